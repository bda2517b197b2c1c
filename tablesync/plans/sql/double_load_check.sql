-- uses: side_counts
WITH contents AS (
    SELECT * EXCLUDE (xmin, objectid, gdb_geomattr_data), count(*) AS copies, count(DISTINCT xmin) AS writes
    FROM source_rows GROUP BY ALL
)
SELECT table_owner, table_name, source_count AS row_count, count(*) AS distinct_rows, min(copies) AS min_copies,
    max(copies) AS max_copies, count(*) FILTER (writes > 1) AS rewritten, viewer_count,
    rewritten * 2 > distinct_rows AND source_count > viewer_count AS double_load
FROM contents JOIN side_counts USING (table_owner, table_name)
GROUP BY table_owner, table_name, source_count, viewer_count
