-- uses: config_values
SELECT file_path,
    CASE WHEN NOT regexp_full_match(file_path, '[^/]+/[^/]*\.ya?ml') THEN 'ignored'
         WHEN regexp_full_match(body, '(\s|---|#[^\n]*)*') THEN 'empty'
         WHEN texts['account_name'] IS NULL OR has_bad_value THEN 'invalid'
         WHEN texts['status'] IN ('disabled', 'needs_review') THEN texts['status']
         WHEN list_has_any(set_keys, ['is_view', 'view_name']) THEN 'view'
         WHEN texts['status'] = 'enabled' THEN 'enabled'
         ELSE 'other_status' END AS outcome,
    if(outcome IN ('ignored', 'empty', 'invalid'), NULL, texts['account_name']) AS table_owner,
    if(outcome = 'ignored', NULL, lower(split_part(split_part(file_path, '/', 2), '.', 1))) AS table_name
FROM config_files LEFT JOIN config_values USING (file_path)
