-- uses: dataset_settings, registration_status
SELECT
    unnest(if(data_type LIKE 'bool%', ['10.9', '10.9.0.2.8', '10.10.0'], ['10.9', '10.9.0.2.8'])) AS gdb_version,
    d.table_owner, d.table_name, column_name, data_type,
    if(data_type LIKE 'bool%', 'never_supported', 'needs_newer_version') AS reason
FROM dataset_settings d
JOIN registration_status USING (table_owner, table_name)
JOIN column_catalog c ON c.table_schema = d.table_owner AND c.table_name = d.table_name
WHERE (force_registered OR registration = 'registered')
    AND data_type IN ('bool', 'boolean', 'int8', 'bigint')
    AND column_name NOT IN ('objectid', 'gdb_geomattr_data', 'shape')
