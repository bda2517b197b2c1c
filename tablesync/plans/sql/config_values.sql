-- uses: config_entries
-- One row per config file that has entries, with its set values in maps.
SELECT file_path,
    coalesce(list(key) FILTER (is_set), []) AS set_keys,
    map_from_entries(list((key, if(is_set, text, NULL)))) AS texts,
    map_from_entries(list((key, if(is_set, coalesce(number, try_cast(text AS BIGINT)), NULL)))) AS numbers,
    NOT bool_or(key = 'migrated' AND kind <> 'null' AND NOT is_set) AS migrated,
    bool_or(file_is_broken OR is_set AND CASE
        WHEN key IN ('share_privileges', 'override_viewer_account', 'oracle_account_name',
                     'ago_alternate_upload_name', 'index_fields') THEN text IS NULL
        WHEN key = 'rowcount_difference_threshold' THEN number IS NULL
        WHEN key = 'execution_timeout' THEN number IS NULL AND NOT regexp_full_match(coalesce(text, ''), '[0-9]+')
        ELSE false END) AS has_bad_value
FROM config_entries
GROUP BY file_path
