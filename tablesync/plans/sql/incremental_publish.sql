-- uses: content_copies, incremental_extract
WITH keys AS (
    SELECT table_owner, table_name, record_id, sum(source_copies) AS in_source, sum(viewer_copies) AS in_store,
        bool_and(source_copies = viewer_copies) AS equal
    FROM content_copies GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        FROM incremental_extract e
        WHERE e.table_owner = k.table_owner AND e.table_name = k.table_name
            AND e.record_id IS NOT DISTINCT FROM k.record_id) AS touched
    FROM keys k
)
SELECT table_owner, table_name, count(*) FILTER (touched AND in_store = 0) AS inserted_keys,
    count(*) FILTER (touched AND in_store > 0) AS replaced_keys, count(*) FILTER (in_source = 0) AS deleted_keys,
    sum(if(touched OR in_source = 0, in_source, in_store))::BIGINT AS rows_after,
    bool_and(touched OR in_source = 0 OR equal) AS in_sync
FROM judged
GROUP BY ALL
HAVING sum(in_source) > 0
