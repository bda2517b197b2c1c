-- uses: dataset_settings, row_count_drift
WITH unpublished AS (
    SELECT table_owner, table_name, count(*) AS contents
    FROM (
        SELECT * EXCLUDE (xmin, objectid, gdb_geomattr_data) FROM source_rows
        EXCEPT
        SELECT * EXCLUDE (xmin, objectid, gdb_geomattr_data) FROM viewer_rows
    )
    GROUP BY ALL
), compared AS (
    SELECT table_owner, table_name, verdict, check_schema = table_owner AS self_compare,
        if(verdict = 'equal', if(self_compare, 0, coalesce(contents, 0)), NULL) AS diff_rows
    FROM dataset_settings
    JOIN row_count_drift USING (table_owner, table_name)
    LEFT JOIN unpublished USING (table_owner, table_name)
)
SELECT table_owner, table_name, self_compare,
    CASE WHEN verdict IN ('empty_source', 'first_run') THEN verdict WHEN verdict <> 'equal' THEN 'count'
         WHEN diff_rows > 0 THEN 'content' ELSE 'same' END AS reason,
    diff_rows, reason IN ('first_run', 'count', 'content') AS different
FROM compared
