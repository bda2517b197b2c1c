-- uses: dataset_settings
WITH aged AS (
    SELECT d.table_owner, d.table_name,
        floor((epoch(TIMESTAMPTZ '2024-11-11 12:00:00+00') - epoch(recorded)) / 86400)::BIGINT AS days_since_run,
        floor((epoch(TIMESTAMPTZ '2024-11-11 12:00:00+00') - epoch(data_last_updated)) / 86400)::BIGINT
            AS days_since_change
    FROM dataset_settings d
    LEFT JOIN change_tracker t ON t.table_owner = lower(d.table_owner) AND t.table_name = d.table_name
)
SELECT *,
    CASE WHEN days_since_run IS NULL THEN 'untracked' WHEN days_since_run >= 14 THEN 'not_running'
         WHEN days_since_change IS NULL THEN 'no_change_known' WHEN days_since_change >= 90 THEN 'dormant'
         ELSE 'fresh' END AS freshness,
    if(days_since_change IS NULL, NULL,
        rank() OVER (PARTITION BY table_owner ORDER BY days_since_change DESC NULLS LAST)) AS stale_rank
FROM aged
