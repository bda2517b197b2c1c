-- uses: dataset_settings
-- What each role holds on each dataset's viewer table.
SELECT table_owner, d.table_name, grantee, list(DISTINCT privilege_type ORDER BY privilege_type) AS held
FROM dataset_settings d JOIN table_grants g ON g.table_schema = d.viewer_schema AND g.table_name = d.table_name
GROUP BY ALL
