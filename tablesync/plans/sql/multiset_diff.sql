-- uses: content_copies
SELECT table_owner, table_name, sum(source_copies)::BIGINT AS source_count, sum(viewer_copies)::BIGINT AS viewer_count,
    sum(greatest(source_copies - viewer_copies, 0))::BIGINT AS added_rows,
    sum(greatest(viewer_copies - source_copies, 0))::BIGINT AS removed_rows,
    count(*) FILTER (viewer_copies = 0) AS added_distinct, count(*) FILTER (source_copies = 0) AS removed_distinct,
    source_count = viewer_count AND added_distinct = 0 AND added_rows > 0 AS hidden
FROM content_copies
GROUP BY table_owner, table_name
