-- uses: config_load, config_entries
WITH valid AS (SELECT * FROM config_load WHERE outcome NOT IN ('ignored', 'empty', 'invalid'))
SELECT key AS config_key, count(*) AS files, count(*) FILTER (is_set) AS files_set,
    count(*) FILTER (outcome = 'enabled') AS files_enabled, count(DISTINCT table_owner) AS owners,
    min(file_path) AS first_path, count(*) * 50 < (SELECT count(*) FROM valid) AS rare
FROM valid JOIN config_entries USING (file_path)
GROUP BY key
