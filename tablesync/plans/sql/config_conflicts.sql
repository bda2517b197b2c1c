-- uses: file_settings
SELECT kind, claim, count(*) AS files, list(file_path ORDER BY file_path) AS file_paths
FROM (
    SELECT file_path, unnest(['source', 'job', 'target']) AS kind,
        unnest([table_owner || '.' || table_name, job_id, viewer_schema || '.' || table_name]) AS claim
    FROM file_settings
)
GROUP BY kind, claim
HAVING count(*) > 1
