-- uses: dataset_settings, config_values, content_copies
SELECT c.* EXCLUDE (source_copies, viewer_copies),
    if(viewer_copies > 0, data_last_updated, TIMESTAMPTZ '2024-11-11 12:00:00+00') AS valid_from,
    if(source_copies > 0, NULL, TIMESTAMPTZ '2024-11-11 12:00:00+00') AS valid_to,
    source_copies > 0 AS is_current
FROM content_copies c
JOIN dataset_settings d ON d.table_owner = c.table_owner AND d.table_name = c.table_name
JOIN config_values USING (file_path)
LEFT JOIN change_tracker t ON t.table_owner = lower(c.table_owner) AND t.table_name = c.table_name
WHERE list_contains(set_keys, 'track_history')
