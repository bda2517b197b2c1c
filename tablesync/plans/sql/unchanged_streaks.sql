-- uses: check_runs
WITH numbered AS (
    SELECT *, sum(different::INT) OVER in_order AS streak, lead(run_id) OVER in_order IS NULL AS is_last
    FROM check_runs
    WHERE complete
    WINDOW in_order AS (PARTITION BY table_owner, table_name ORDER BY checked_at, run_id)
)
SELECT table_owner, table_name, first(run_id ORDER BY checked_at, run_id) AS first_run_id,
    min(checked_at) AS started_at, max(checked_at) AS ended_at, count(*) AS runs,
    sum(row_count)::BIGINT AS rows_copied, bool_or(is_last) AS ongoing
FROM numbered
WHERE NOT different
GROUP BY table_owner, table_name, streak
HAVING count(*) >= 3
