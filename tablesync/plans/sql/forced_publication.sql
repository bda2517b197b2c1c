-- uses: prepublish_checks, side_counts
SELECT p.table_owner, p.table_name, error, if(p.row_count = 0, 'no_facts', 'forced') AS outcome,
    coalesce(viewer_count, 0) AS rows_before, if(outcome = 'forced', p.row_count, rows_before) AS rows_after,
    if(outcome = 'forced' AND different, TIMESTAMPTZ '2024-11-11 12:00:00+00', t.data_last_updated)
        AS data_last_updated
FROM prepublish_checks p
LEFT JOIN side_counts USING (table_owner, table_name)
LEFT JOIN change_tracker t ON t.table_owner = lower(p.table_owner) AND t.table_name = p.table_name
WHERE error IS NOT NULL
