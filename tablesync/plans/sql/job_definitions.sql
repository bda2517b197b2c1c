-- uses: dataset_settings, config_values, config_tags
SELECT table_owner, table_name, job_id, texts['schedule_interval'] AS schedule, timeout_minutes,
    numbers['dagrun_timeout'] AS run_timeout_seconds, list(tag ORDER BY tag_no) AS tags
FROM dataset_settings JOIN config_values USING (file_path) JOIN config_tags USING (table_owner, table_name)
GROUP BY ALL
