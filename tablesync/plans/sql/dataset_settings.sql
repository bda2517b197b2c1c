-- uses: file_settings
SELECT * FROM file_settings
QUALIFY file_path = min(file_path) OVER (PARTITION BY table_owner, table_name)
