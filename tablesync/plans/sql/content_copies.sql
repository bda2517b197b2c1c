-- Each dataset's distinct contents, with how often either side has them.
SELECT * EXCLUDE (xmin, objectid, gdb_geomattr_data, in_source) REPLACE (if(reading = 0, 0, reading) AS reading),
    count(*) FILTER (in_source) AS source_copies, count(*) FILTER (NOT in_source) AS viewer_copies
FROM (SELECT *, true AS in_source FROM source_rows UNION ALL SELECT *, false FROM viewer_rows)
GROUP BY ALL
