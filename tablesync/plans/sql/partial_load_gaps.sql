WITH ids AS (
    SELECT DISTINCT table_owner, table_name, record_id, EXISTS (
        FROM source_rows s
        WHERE s.table_owner = v.table_owner AND s.table_name = v.table_name AND s.record_id = v.record_id) AS kept
    FROM viewer_rows v
    WHERE record_id IS NOT NULL
), numbered AS (
    SELECT *, sum(kept::INT) OVER (PARTITION BY table_owner, table_name ORDER BY record_id) AS gap,
        max(record_id) OVER (PARTITION BY table_owner, table_name) AS greatest_id
    FROM ids
)
SELECT table_owner, table_name, min(record_id) AS first_id, max(record_id) AS last_id, count(*) AS lost_ids,
    max(record_id) = max(greatest_id) AS at_end
FROM numbered
WHERE NOT kept
GROUP BY table_owner, table_name, gap
