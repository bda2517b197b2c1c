SELECT table_owner, table_name, count(*) AS row_count, max(xmin) AS xmin_num,
    count(*) FILTER (xmin = newest) AS newest_rows, count(DISTINCT xmin) AS transactions
FROM (SELECT *, max(xmin) OVER (PARTITION BY table_owner, table_name) AS newest FROM source_rows)
GROUP BY ALL
