-- uses: side_counts, multiset_diff
SELECT c.table_owner, c.table_name, newest_xmin <> xmin_num AS xmin_moved, c.source_count <> row_count AS count_moved,
    added_rows + removed_rows > 0 AS content_moved,
    if(xmin_moved OR count_moved, if(content_moved, 'caught', 'false_alarm'), if(content_moved, 'missed', 'quiet'))
        AS finding
FROM side_counts c
JOIN multiset_diff USING (table_owner, table_name)
JOIN change_tracker t ON t.table_owner = lower(c.table_owner) AND t.table_name = lower(c.table_name)
WHERE c.source_count > 0 AND xmin_num IS NOT NULL AND row_count IS NOT NULL
