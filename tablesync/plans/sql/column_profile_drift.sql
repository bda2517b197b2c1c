-- uses: side_counts
WITH both_sides AS (
    SELECT *, 'source' AS side FROM source_rows UNION ALL SELECT *, 'viewer' FROM viewer_rows
), wide AS (
    SELECT table_owner, table_name, side, [
        count(*) - count(COLUMNS(* EXCLUDE (table_owner, table_name, side, xmin, objectid, gdb_geomattr_data))),
        count(DISTINCT COLUMNS(* EXCLUDE (table_owner, table_name, side, xmin, objectid, gdb_geomattr_data)))]
    FROM both_sides
    GROUP BY table_owner, table_name, side
), profiles AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (table_owner, table_name, side)) INTO NAME column_name VALUE figures
)
SELECT table_owner, table_name, column_name, s.figures[1] AS source_nulls, v.figures[1] AS viewer_nulls,
    s.figures[2] AS source_distinct, v.figures[2] AS viewer_distinct,
    10 * abs(source_nulls::HUGEINT * viewer_count - viewer_nulls::HUGEINT * source_count)
        > source_count::HUGEINT * viewer_count AS drifted
FROM profiles s
JOIN profiles v USING (table_owner, table_name, column_name)
JOIN side_counts USING (table_owner, table_name)
WHERE s.side = 'source' AND v.side = 'viewer'
