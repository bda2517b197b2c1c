-- uses: check_runs
WITH weekly AS (
    SELECT *, date_trunc('week', timezone('America/New_York', checked_at))::DATE AS week_start,
        if(different, 0, row_count) AS idle
    FROM check_runs WHERE complete
)
SELECT table_owner, week_start, count(*) AS runs, try_cast(sum(row_count) AS BIGINT) AS rows_copied,
    count(*) FILTER (NOT different) AS idle_runs, try_cast(sum(idle) AS BIGINT) AS idle_rows,
    sum(idle) / sum(row_count) AS idle_share,
    first(table_name ORDER BY table_idle DESC, table_name) FILTER (NOT different) AS worst_table
FROM (SELECT *, sum(idle) OVER (PARTITION BY table_owner, table_name, week_start) AS table_idle FROM weekly)
GROUP BY table_owner, week_start
