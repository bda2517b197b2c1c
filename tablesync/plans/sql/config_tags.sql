-- uses: dataset_settings, config_entries, config_values
WITH placed AS (
    SELECT file_path, 0 AS place, 0 AS sub_place, table_owner AS tag FROM dataset_settings
    UNION ALL
    SELECT file_path, first_position, 0, CASE
        WHEN key = 'ago_access' AND text = 'public' THEN 'ago_public_access'
        WHEN key = 'ago_access' AND text IN ('enterprise', 'citywide') THEN 'ago_enterprise_access'
        WHEN key IN ('upload_to_carto', 'upload_to_ago') THEN replace(key, 'upload_to_', '')
        WHEN key IN ('dbt_projects', 'dbt_project_source_tests') THEN 'dbt'
        WHEN key = 'primary_keys' THEN 'primary_key'
        WHEN key = 'reproject_viewer_to_srid' THEN 'reproject_srid'
        WHEN key IN ('large_dataset', 'managed_share', 'opendata_ago_refresh', 'opendata_s3_upload', 'track_history')
            THEN key END
    FROM config_entries WHERE is_set
    UNION ALL
    SELECT v.file_path, coalesce(first_position, 1000000), 0, 'migrated'
    FROM config_values v LEFT JOIN config_entries e ON e.file_path = v.file_path AND key = 'migrated'
    WHERE migrated
    UNION ALL
    SELECT d.file_path, coalesce(first_position, 1000001),
        generate_subscripts(string_split(shares, ','), 1), 'share_to_' || unnest(string_split(shares, ','))
    FROM dataset_settings d LEFT JOIN config_entries e ON e.file_path = d.file_path AND key = 'share_privileges'
)
SELECT table_owner, table_name,
    (row_number() OVER (PARTITION BY file_path ORDER BY place, sub_place))::INT AS tag_no, tag
FROM dataset_settings JOIN placed USING (file_path)
WHERE tag IS NOT NULL
