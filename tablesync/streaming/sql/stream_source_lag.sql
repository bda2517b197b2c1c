SELECT s.table_owner, s.table_name, count(*) AS row_count, max(xmin) AS xmin_num, max(t.xmin_num) AS tracked_xmin,
    count(*) FILTER (t.xmin_num IS NULL OR xmin > t.xmin_num) AS rows_ahead,
    min(xmin) FILTER (t.xmin_num IS NULL OR xmin > t.xmin_num) AS oldest_ahead
FROM source_rows s
LEFT JOIN change_tracker t ON t.table_owner = lower(s.table_owner) AND t.table_name = lower(s.table_name)
GROUP BY ALL
