-- Each dataset's number of rows on both sides, and the source's newest row version.
SELECT table_owner, table_name, count(*) FILTER (in_source) AS source_count,
    count(*) FILTER (NOT in_source) AS viewer_count, max(xmin) FILTER (in_source) AS newest_xmin
FROM (
    SELECT table_owner, table_name, xmin, true AS in_source FROM source_rows
    UNION ALL
    SELECT table_owner, table_name, xmin, false FROM viewer_rows
)
GROUP BY ALL
