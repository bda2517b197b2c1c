-- uses: check_runs
WITH waiting AS (
    SELECT r.*, row_number() OVER (PARTITION BY table_owner, table_name ORDER BY checked_at DESC, run_id DESC) AS age
    FROM check_runs r LEFT JOIN change_tracker USING (table_owner, table_name)
    WHERE recorded IS NULL OR recorded < checked_at
)
SELECT table_owner, table_name, count(*) AS pending, min(checked_at) AS waiting_since,
    max(run_id) FILTER (age = 1) AS latest_run_id, if(bool_or(age = 1 AND complete), 'copy', 'checks') AS resume_at,
    coalesce(min(age) FILTER (different) > 1, false) AS change_at_risk
FROM waiting
GROUP BY ALL
