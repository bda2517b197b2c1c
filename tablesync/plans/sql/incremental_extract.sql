SELECT s.table_owner, s.table_name, xmin_num AS mark, s.* EXCLUDE (table_owner, table_name, objectid, gdb_geomattr_data)
FROM source_rows s
LEFT JOIN change_tracker t ON t.table_owner = lower(s.table_owner) AND t.table_name = lower(s.table_name)
WHERE xmin_num IS NULL OR xmin > xmin_num
