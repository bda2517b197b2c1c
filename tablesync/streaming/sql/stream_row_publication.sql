SELECT DISTINCT * EXCLUDE (objectid, gdb_geomattr_data) REPLACE (if(reading = 0, 0, reading) AS reading)
FROM source_rows
WHERE record_id IS NOT NULL
QUALIFY xmin = max(xmin) OVER (PARTITION BY table_owner, table_name, record_id)
