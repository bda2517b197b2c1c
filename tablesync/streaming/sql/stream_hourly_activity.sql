SELECT table_owner, timezone('UTC', date_trunc('hour', timezone('UTC', pushed_at))) AS hour_start, count(*) AS pushes,
    count(*) FILTER (try_number > 1) AS retry_pushes,
    count(*) FILTER (ends_with(fact_key, '_TABLE_DIFFERENT') AND fact_value = 'true') AS change_pushes,
    max(pushed_at) AS last_pushed
FROM (SELECT DISTINCT * FROM run_facts)
GROUP BY ALL
