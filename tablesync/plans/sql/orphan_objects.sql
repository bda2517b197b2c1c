-- uses: dataset_settings
SELECT 'viewer_table' AS kind, schemaname AS schema_name, tablename AS table_name
FROM table_catalog
ANTI JOIN dataset_settings d ON d.table_name = tablename AND schemaname IN (viewer_schema, table_owner)
WHERE starts_with(schemaname, 'viewer_')
UNION
SELECT 'published_rows', table_owner, table_name
FROM viewer_rows ANTI JOIN dataset_settings USING (table_owner, table_name)
UNION
SELECT 'tracker_row', t.table_owner, t.table_name
FROM change_tracker t
ANTI JOIN dataset_settings d ON t.table_owner = lower(d.table_owner) AND t.table_name = d.table_name
UNION
SELECT 'registration', table_schema, table_name
FROM geo_registry ANTI JOIN table_catalog ON schemaname = table_schema AND lower(tablename) = lower(table_name)
