-- uses: multiset_diff
SELECT table_owner, table_name, source_count, viewer_count,
    CASE WHEN viewer_count = 0 THEN 'unpublished' WHEN source_count = 0 THEN 'no_source_rows'
         WHEN added_rows + removed_rows > 0 THEN 'changed' ELSE 'same' END AS status
FROM multiset_diff
