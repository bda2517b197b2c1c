-- uses: publication_run, side_counts
WITH upserted AS (
    SELECT lower(r.table_owner) AS table_owner, table_name, xmin_num, 'finished' AS status, row_count, recorded,
        data_last_updated
    FROM publication_run r
    WHERE state = 'finished'
    QUALIFY row_number() OVER (PARTITION BY lower(r.table_owner), table_name ORDER BY r.table_owner) = 1
), tracker AS (
    SELECT * FROM upserted UNION ALL SELECT * FROM change_tracker ANTI JOIN upserted USING (table_owner, table_name)
)
SELECT tracker.*, coalesce(published_rows, viewer_count, 0) AS published_rows
FROM tracker
LEFT JOIN publication_run USING (table_owner, table_name)
LEFT JOIN side_counts USING (table_owner, table_name)
