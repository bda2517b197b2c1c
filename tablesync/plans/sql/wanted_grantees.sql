-- uses: dataset_settings
WITH entries AS (
    SELECT file_path, unnest(string_split(shares, ',')) AS entry FROM dataset_settings
), stems AS (
    SELECT *, replace(viewer_schema, 'viewer_', '') AS stem FROM dataset_settings
), roles(file_path, grantee) AS (
    SELECT file_path, if(entry = 'enterprise', 'departments', entry) FROM entries WHERE entry <> ''
    UNION SELECT file_path, entry || '_read' FROM entries WHERE entry NOT IN ('', 'ago', 'enterprise')
    UNION SELECT file_path, 'db2_admin' FROM stems WHERE stem <> 'staff_records'
    UNION SELECT file_path, unnest([table_owner, table_owner || '_read', stem, stem || '_read', viewer_schema,
        regexp_replace(viewer_schema, '^[^_]*_', ''), 'viewer', 'db2_superuser']) FROM stems
)
SELECT table_owner, table_name, viewer_schema, grantee,
    if(grantee IN ('viewer', 'db2_superuser', viewer_schema), 'all', 'select') AS access_level
FROM dataset_settings JOIN roles USING (file_path)
