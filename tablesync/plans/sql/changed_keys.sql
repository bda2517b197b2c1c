-- uses: content_copies
-- The business keys whose sets of contents differ between the sides.
SELECT table_owner, table_name, record_id,
    CASE WHEN sum(viewer_copies) = 0 THEN 'insert' WHEN sum(source_copies) = 0 THEN 'delete'
         WHEN count(*) FILTER (source_copies > 0) = 1 AND count(*) FILTER (viewer_copies > 0) = 1 THEN 'update'
         ELSE 'conflict' END AS change_kind
FROM content_copies
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(source_copies = 0 OR viewer_copies = 0)
