-- uses: dataset_settings
WITH typed AS (
    SELECT table_schema, table_name, column_name, if(column_name = 'shape', 'geometry', data_type) AS data_type
    FROM column_catalog
), source AS (
    SELECT table_owner, d.table_name, column_name, data_type AS source_type
    FROM dataset_settings d JOIN typed c ON c.table_schema = d.table_owner AND c.table_name = d.table_name
), target AS (
    SELECT table_owner, d.table_name, column_name, data_type AS target_type
    FROM dataset_settings d JOIN typed c ON c.table_schema = d.check_schema AND c.table_name = d.table_name
)
SELECT table_owner, table_name, column_name,
    CASE WHEN target_type IS NULL THEN 'source_only' WHEN source_type IS NULL THEN 'target_only'
         ELSE 'type_mismatch' END AS kind,
    source_type, target_type
FROM (FROM source FULL JOIN target USING (table_owner, table_name, column_name))
SEMI JOIN source USING (table_owner, table_name)
SEMI JOIN target USING (table_owner, table_name)
WHERE source_type IS DISTINCT FROM target_type AND column_name NOT IN ('objectid', 'gdb_geomattr_data')
