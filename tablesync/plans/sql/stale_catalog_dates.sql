-- uses: catalog_match
WITH shown_dates AS (
    SELECT catalog_id, max(data_last_updated) AS shown
    FROM catalog_records
    WHERE strftime(try_strptime(data_last_updated, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = data_last_updated
    GROUP BY ALL
)
SELECT m.table_owner, m.table_name, catalog_id, shown,
    strftime(timezone('America/New_York', data_last_updated), '%Y-%m-%dT%H:%M:%SZ') AS expected,
    strftime(timezone('UTC', data_last_updated), '%Y-%m-%dT%H:%M:%SZ') AS true_utc,
    CASE WHEN shown IS NULL THEN 'unreadable' WHEN shown < expected THEN 'behind' ELSE 'ahead' END AS finding
FROM catalog_match m
JOIN change_tracker t ON t.table_owner = lower(m.table_owner) AND t.table_name = m.table_name
LEFT JOIN shown_dates USING (catalog_id)
WHERE catalog_id IS NOT NULL AND data_last_updated IS NOT NULL AND shown IS DISTINCT FROM expected
