-- uses: dataset_settings
SELECT * EXCLUDE (xmin, gdb_geomattr_data) FROM source_rows SEMI JOIN dataset_settings USING (table_owner, table_name)
UNION ALL
SELECT * EXCLUDE (xmin, gdb_geomattr_data) FROM viewer_rows ANTI JOIN dataset_settings USING (table_owner, table_name)
