-- uses: dataset_settings, schema_diff
WITH widths AS (
    SELECT table_schema, table_name, count(*) AS width FROM column_catalog GROUP BY ALL
), differences AS (
    SELECT table_owner, table_name,
        list_sort(list(column_name || ':' || source_type) FILTER (kind <> 'target_only')) AS in_source,
        list_sort(list(column_name || ':' || target_type) FILTER (kind <> 'source_only')) AS in_target
    FROM schema_diff GROUP BY ALL
)
SELECT d.table_owner, d.table_name, coalesce(s.width, 0) AS source_columns, coalesce(t.width, 0) AS target_columns,
    CASE WHEN source_columns = 0 OR target_columns = 0 THEN 'no_columns'
         WHEN x.table_name IS NOT NULL THEN 'schema_mismatch' END AS problem,
    coalesce(in_source, []) AS only_in_source, coalesce(in_target, []) AS only_in_target
FROM dataset_settings d
LEFT JOIN widths s ON s.table_schema = d.table_owner AND s.table_name = d.table_name
LEFT JOIN widths t ON t.table_schema = d.check_schema AND t.table_name = d.table_name
LEFT JOIN differences x ON x.table_owner = d.table_owner AND x.table_name = d.table_name
