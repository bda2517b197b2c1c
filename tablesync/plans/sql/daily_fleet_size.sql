-- uses: check_runs
WITH sizes AS (
    SELECT table_owner, row_count, run_date, run_day
    FROM (SELECT *, timezone('UTC', checked_at)::DATE AS run_day FROM check_runs WHERE complete)
    JOIN (SELECT DATE '2024-10-14' + unnest(range(28))::INT AS run_date) ON run_day <= run_date
    QUALIFY row_number() OVER (PARTITION BY table_owner, table_name, run_date ORDER BY checked_at DESC, run_id DESC) = 1
)
SELECT table_owner, run_date, count(*) AS datasets, sum(row_count)::BIGINT AS total_rows,
    count(*) FILTER (run_day < run_date) AS carried
FROM sizes
GROUP BY ALL
