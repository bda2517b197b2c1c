-- uses: prepublish_checks, multiset_diff
WITH decided AS (
    SELECT table_owner, table_name, row_count,
        CASE WHEN error IS NOT NULL THEN 'blocked' WHEN added_rows + removed_rows = 0 THEN 'skipped'
             ELSE 'copied' END AS action,
        action = 'copied' AS from_source
    FROM prepublish_checks LEFT JOIN multiset_diff USING (table_owner, table_name)
), both_sides AS (
    SELECT *, true AS from_source FROM source_rows UNION ALL SELECT *, false FROM viewer_rows
)
SELECT table_owner, table_name, action, if(from_source, row_count, 0) AS rows_written, count(xmin) AS rows_after,
    sum(amount)::DECIMAL(24, 2) AS amount_after
FROM decided LEFT JOIN both_sides USING (table_owner, table_name, from_source)
GROUP BY ALL
