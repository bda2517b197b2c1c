-- uses: dataset_settings, side_counts
WITH banded AS (
    SELECT table_owner, table_name, coalesce(source_count, 0) AS n,
        if(check_schema = table_owner, n, coalesce(viewer_count, 0)) AS v,
        if(n = 0 OR v = 0 OR n = v, NULL, coalesce(threshold_pct, if(n < 50 AND v < 50, 200, 15))) AS used_pct,
        trunc(v * (1 - used_pct * 0.01::DOUBLE))::BIGINT AS lower_bound,
        trunc(v * (1 + used_pct * 0.01::DOUBLE))::BIGINT AS upper_bound
    FROM dataset_settings LEFT JOIN side_counts USING (table_owner, table_name)
)
SELECT table_owner, table_name, n AS source_count, v AS target_count,
    CASE WHEN n = 0 THEN 'empty_source' WHEN v = 0 THEN 'first_run' WHEN n = v THEN 'equal'
         WHEN n > upper_bound THEN 'too_many' WHEN n < lower_bound THEN 'too_few' ELSE 'within' END AS verdict,
    used_pct, lower_bound, upper_bound
FROM banded
