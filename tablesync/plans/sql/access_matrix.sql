-- uses: held_privileges, wanted_grantees, side_counts
SELECT table_owner, grantee, count(*) AS datasets, coalesce(sum(viewer_count), 0)::BIGINT AS readable_rows,
    count(*) FILTER (access_level IS NULL) AS unwanted_datasets,
    coalesce(sum(viewer_count) FILTER (access_level IS NULL), 0)::BIGINT AS unwanted_rows
FROM held_privileges
LEFT JOIN wanted_grantees USING (table_owner, table_name, grantee)
LEFT JOIN side_counts USING (table_owner, table_name)
WHERE list_contains(held, 'SELECT') AND grantee <> 'postgres'
GROUP BY ALL
