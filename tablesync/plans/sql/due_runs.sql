-- uses: check_runs
-- Each dataset's latest run, if it is complete and the tracker has not recorded it.
SELECT latest.*
FROM (
    FROM check_runs
    QUALIFY row_number() OVER (PARTITION BY table_owner, table_name ORDER BY checked_at DESC, run_id DESC) = 1
) latest
LEFT JOIN change_tracker USING (table_owner, table_name)
WHERE complete AND (recorded IS NULL OR recorded < checked_at)
