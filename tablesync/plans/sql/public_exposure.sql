-- uses: dataset_settings, config_values, held_privileges, wanted_grantees, portal_item_resolution, side_counts
WITH exposures AS (
    SELECT table_owner, table_name, CASE grantee WHEN 'PUBLIC' THEN 'public_grant'
        WHEN 'departments' THEN 'all_departments' WHEN 'db2_admin' THEN 'admin_on_sensitive' END AS kind
    FROM held_privileges ANTI JOIN wanted_grantees USING (table_owner, table_name, grantee)
    UNION ALL
    SELECT table_owner, table_name, 'public_item'
    FROM portal_item_resolution
    JOIN portal_items USING (item_id)
    JOIN dataset_settings USING (table_owner, table_name)
    JOIN config_values USING (file_path)
    WHERE item_access = 'public' AND texts['ago_access'] IS DISTINCT FROM 'public'
)
SELECT table_owner, table_name, kind, coalesce(viewer_count, 0) AS exposed_rows
FROM exposures LEFT JOIN side_counts USING (table_owner, table_name)
WHERE kind IS NOT NULL
