-- uses: publication_run, side_counts
WITH largest AS (
    FROM publication_run LEFT JOIN side_counts USING (table_owner, table_name)
    ORDER BY coalesce(source_count, 0) DESC, table_owner, table_name LIMIT 1
), steps AS (
    SELECT table_owner, table_name, unnest([1, 2, 3, 4]) AS seq,
        unnest(['checks', 'copy', 'privileges', 'tracker']) AS step,
        unnest(CASE largest.state
            WHEN 'failed_checks' THEN ['failed', 'upstream_failed', 'upstream_failed', 'upstream_failed']
            WHEN 'copied_only' THEN ['success', 'success', 'skipped', 'skipped']
            WHEN 'failed_privileges' THEN ['success', 'success', 'failed', 'upstream_failed']
            WHEN 'failed_metadata' THEN ['success', 'success', 'success', 'failed']
            ELSE ['success', 'success', 'success', 'success'] END) AS state,
        unnest([source_count, published_rows, statements, 1]) AS handled
    FROM largest
)
SELECT * REPLACE (if(state = 'success', handled, NULL) AS handled) FROM steps
