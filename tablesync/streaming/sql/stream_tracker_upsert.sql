-- uses: check_runs
WITH advanced AS (
    SELECT table_owner, table_name, last(r.xmin_num ORDER BY checked_at, run_id) AS xmin_num, 'finished' AS status,
        last(r.row_count ORDER BY checked_at, run_id) AS row_count, max(checked_at) AS recorded,
        coalesce(max(checked_at) FILTER (different), max(t.data_last_updated)) AS data_last_updated
    FROM check_runs r LEFT JOIN change_tracker t USING (table_owner, table_name)
    WHERE complete AND (t.recorded IS NULL OR t.recorded < checked_at)
    GROUP BY table_owner, table_name
)
SELECT * FROM advanced
UNION ALL
SELECT * FROM change_tracker ANTI JOIN advanced USING (table_owner, table_name)
