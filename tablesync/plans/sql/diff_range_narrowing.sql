-- uses: content_copies
WITH RECURSIVE ranges AS (
    SELECT table_owner, table_name, range_level, record_id >> (4 * range_level) AS prefix,
        sum(source_copies)::BIGINT AS source_count, sum(viewer_copies)::BIGINT AS viewer_count,
        range_level > 0 AND source_count + viewer_count > 32 AS is_split
    FROM (SELECT *, unnest(range(16)) AS range_level FROM content_copies WHERE record_id IS NOT NULL)
    GROUP BY table_owner, table_name, range_level, prefix
    HAVING bool_or(source_copies <> viewer_copies)
), reached AS (
    SELECT * FROM ranges WHERE range_level = 15
    UNION ALL
    SELECT child.*
    FROM reached parent JOIN ranges child
        ON child.table_owner = parent.table_owner AND child.table_name = parent.table_name
        AND child.range_level = parent.range_level - 1 AND child.prefix >> 4 = parent.prefix
    WHERE parent.is_split
)
SELECT table_owner, table_name, prefix * (1::BIGINT << (4 * range_level)) AS range_start,
    range_level::INT AS range_level, source_count, viewer_count
FROM reached
WHERE NOT is_split
