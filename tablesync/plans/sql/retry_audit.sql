-- uses: check_runs, logged_facts
WITH attempts AS (
    SELECT table_owner, table_name, run_id, try_number, count(DISTINCT kind) AS kinds, min(pushed_at) AS began
    FROM logged_facts GROUP BY ALL
), unstable AS (
    SELECT table_owner, table_name, run_id, list(kind ORDER BY kind) AS names
    FROM (
        SELECT table_owner, table_name, run_id, kind FROM logged_facts WHERE kind IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT fact_value) > 1
    )
    GROUP BY ALL
)
SELECT table_owner, table_name, run_id, tries, complete, count(*) FILTER (kinds < 3) AS broken_tries,
    coalesce(names, []) AS unstable_kinds, min(began) AS first_pushed, checked_at AS last_pushed
FROM check_runs
JOIN attempts USING (table_owner, table_name, run_id)
LEFT JOIN unstable USING (table_owner, table_name, run_id)
WHERE NOT complete OR tries > 1
GROUP BY ALL
