-- uses: due_runs
SELECT r.table_owner, r.table_name, r.xmin_num, 'finished' AS status, r.row_count,
    TIMESTAMPTZ '2024-11-11 12:00:00+00' AS recorded,
    if(different, TIMESTAMPTZ '2024-11-11 12:00:00+00', t.data_last_updated) AS data_last_updated,
    if(t.table_name IS NULL, 'inserted', 'updated') AS action
FROM due_runs r LEFT JOIN change_tracker t ON t.table_owner = r.table_owner AND t.table_name = r.table_name
UNION ALL
SELECT *, 'kept' FROM change_tracker ANTI JOIN due_runs USING (table_owner, table_name)
