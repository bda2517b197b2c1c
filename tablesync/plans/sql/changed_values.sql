-- uses: changed_keys, content_copies
-- One row per updated key and unequal column.
WITH pairs AS (
    SELECT table_owner, table_name, record_id, [
        ('address', s.address = v.address, s.address IS NULL, v.address IS NULL),
        ('category', s.category = v.category, s.category IS NULL, v.category IS NULL),
        ('status', s.status = v.status, s.status IS NULL, v.status IS NULL),
        ('amount', s.amount = v.amount, s.amount IS NULL, v.amount IS NULL),
        ('reading', s.reading = v.reading, s.reading IS NULL, v.reading IS NULL),
        ('is_active', s.is_active = v.is_active, s.is_active IS NULL, v.is_active IS NULL),
        ('opened_on', s.opened_on = v.opened_on, s.opened_on IS NULL, v.opened_on IS NULL),
        ('edited_at', s.edited_at = v.edited_at, s.edited_at IS NULL, v.edited_at IS NULL),
        ('attrs', s.attrs = v.attrs, s.attrs IS NULL, v.attrs IS NULL),
        ('keywords', s.keywords IS NOT DISTINCT FROM v.keywords, s.keywords IS NULL, v.keywords IS NULL),
        ('notes', s.notes = v.notes, s.notes IS NULL, v.notes IS NULL),
        ('shape', s.shape = v.shape, s.shape IS NULL, v.shape IS NULL)
    ]::STRUCT(column_name TEXT, equal BOOLEAN, now_null BOOLEAN, before_null BOOLEAN)[] AS compared
    FROM changed_keys
    JOIN content_copies s USING (table_owner, table_name, record_id)
    JOIN content_copies v USING (table_owner, table_name, record_id)
    WHERE change_kind = 'update' AND s.source_copies > 0 AND v.viewer_copies > 0
)
SELECT *
FROM (
    SELECT table_owner, table_name, record_id, generate_subscripts(compared, 1) AS position,
        unnest(compared, recursive := true)
    FROM pairs
)
WHERE NOT coalesce(equal, now_null AND before_null)
