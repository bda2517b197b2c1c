-- uses: logged_facts
WITH typed AS (
    SELECT *, CASE fact_value WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
        nullif(try_cast(regexp_extract(fact_value, '^[0-9]{1,18}$') AS BIGINT), 0) AS number,
        row_number() OVER (PARTITION BY table_owner, table_name, run_id, kind
            ORDER BY pushed_at DESC, fact_value DESC NULLS LAST) = 1 AS counts
    FROM logged_facts
)
SELECT table_owner, table_name, run_id,
    max(flag) FILTER (counts AND kind = 'TABLE_DIFFERENT') AS different,
    max(number) FILTER (counts AND kind = 'XMIN') AS xmin_num,
    max(number) FILTER (counts AND kind = 'ROW_COUNT') AS row_count,
    different IS NOT NULL AND xmin_num IS NOT NULL AND row_count IS NOT NULL AS complete,
    max(pushed_at) AS checked_at, max(try_number) AS tries
FROM typed
GROUP BY table_owner, table_name, run_id
