WITH numbering AS (
    SELECT table_owner, table_name, count(*) - count(objectid) AS null_ids,
        count(DISTINCT objectid) FILTER (uses > 1) AS repeated_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY table_owner, table_name, objectid) AS uses FROM source_rows)
    GROUP BY ALL
    HAVING count(objectid) > 0
), pairs AS (
    SELECT table_owner, table_name, s.objectid <> v.objectid AS moved
    FROM (FROM source_rows QUALIFY count(*) OVER (PARTITION BY table_owner, table_name, record_id) = 1) s
    JOIN (FROM viewer_rows QUALIFY count(*) OVER (PARTITION BY table_owner, table_name, record_id) = 1) v
        USING (table_owner, table_name, record_id)
)
SELECT table_owner, table_name, null_ids, repeated_ids, null_ids = 0 AND repeated_ids = 0 AS sound,
    count(moved) AS paired, count(*) FILTER (moved) AS renumbered
FROM numbering LEFT JOIN pairs USING (table_owner, table_name)
GROUP BY ALL
