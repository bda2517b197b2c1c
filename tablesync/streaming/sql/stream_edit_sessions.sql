WITH marked AS (
    SELECT table_owner, table_name, edited_at, xmin,
        epoch_us(edited_at) - lag(epoch_us(edited_at)) OVER (PARTITION BY table_owner, table_name ORDER BY edited_at)
            > 1800000000 AS after_pause
    FROM source_rows
    WHERE edited_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY table_owner, table_name ORDER BY edited_at) AS burst
    FROM marked
)
SELECT table_owner, table_name, min(edited_at) AS first_edit, max(edited_at) AS last_edit, count(*) AS edits,
    max(xmin) AS xmin_num
FROM numbered
GROUP BY table_owner, table_name, burst
