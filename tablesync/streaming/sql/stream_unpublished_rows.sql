WITH both_sides AS (
    SELECT *, true AS in_source FROM source_rows UNION ALL SELECT *, false FROM viewer_rows
)
SELECT table_owner, table_name, xmin, objectid, record_id,
    CASE WHEN record_id IS NULL THEN 'keyless'
         WHEN bool_and(in_source) OVER (PARTITION BY table_owner, table_name, record_id) THEN 'new'
         ELSE 'edited' END AS kind
FROM both_sides
QUALIFY bool_and(in_source) OVER (PARTITION BY table_owner, table_name, record_id, address, category, status, amount,
    reading, is_active, opened_on, edited_at, attrs, keywords, notes, shape)
