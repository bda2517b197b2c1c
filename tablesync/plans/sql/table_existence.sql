-- uses: dataset_settings
SELECT *, CASE WHEN NOT source_exists THEN 'no_source' WHEN NOT target_exists THEN 'no_target' END AS problem
FROM (
    SELECT table_owner, table_name,
        EXISTS (FROM table_catalog WHERE schemaname = table_owner AND tablename = table_name) AS source_exists,
        EXISTS (FROM table_catalog WHERE schemaname = check_schema AND tablename = table_name) AS target_exists,
        EXISTS (FROM table_catalog WHERE schemaname = viewer_schema AND tablename = table_name) AS viewer_exists
    FROM dataset_settings
)
