-- uses: changed_values
SELECT table_owner, table_name, column_name, count(*) AS changed, count(*) FILTER (now_null) AS became_null,
    count(*) FILTER (before_null) AS was_null, count(*) FILTER (together = 1) AS changed_alone
FROM (SELECT *, count(*) OVER (PARTITION BY table_owner, table_name, record_id) AS together FROM changed_values)
GROUP BY ALL
