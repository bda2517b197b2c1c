-- uses: config_load, config_values
-- The settings of every enabled file, before one is chosen for each dataset.
SELECT table_owner, table_name, file_path,
    lower(if(migrated, table_owner, coalesce(texts['oracle_account_name'], '')) || '__' || table_name) AS job_id,
    nullif(concat_ws(',',
        regexp_replace(regexp_replace(texts['share_privileges'], '\s*,\s*', ',', 'g'), '^\s+|\s+$', '', 'g'),
        if(list_contains(set_keys, 'upload_to_ago'), 'ago', NULL),
        if(list_contains(set_keys, 'upload_to_carto'), 'carto', NULL)), '') AS shares,
    'viewer_' || coalesce(replace(texts['override_viewer_account'], 'viewer_', ''), table_owner) AS viewer_schema,
    if(shares IS NULL OR list_contains(set_keys, 'dept_managed_etl'), table_owner, viewer_schema) AS check_schema,
    coalesce(numbers['execution_timeout'], 50) AS timeout_minutes,
    numbers['rowcount_difference_threshold'] AS threshold_pct,
    coalesce(texts['ago_alternate_upload_name'], table_name) AS portal_name,
    list_contains(set_keys, 'upload_to_ago') AS to_portal,
    list_contains(set_keys, 'force_viewer_registered') AS force_registered,
    list_contains(set_keys, 'skip_optional_tasks') AS skip_optional
FROM config_load JOIN config_values USING (file_path)
WHERE outcome = 'enabled'
