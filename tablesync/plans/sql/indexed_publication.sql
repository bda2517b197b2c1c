-- uses: dataset_settings, config_values, side_counts
WITH pieces AS (
    SELECT table_owner, table_name, trim(unnest(string_split(texts['index_fields'], ','))) AS field_name,
        generate_subscripts(string_split(texts['index_fields'], ','), 1) AS position
    FROM dataset_settings JOIN config_values USING (file_path)
), fields AS (
    SELECT table_owner, table_name, field_name,
        (row_number() OVER (PARTITION BY table_owner, table_name ORDER BY min(position)))::INT AS field_no,
        field_name IN ('record_id', 'address', 'category', 'status', 'amount', 'reading', 'is_active', 'opened_on',
                       'edited_at', 'attrs', 'notes') AS usable
    FROM pieces
    WHERE field_name <> ''
    GROUP BY table_owner, table_name, field_name
), wide AS (
    SELECT table_owner, table_name, [count(DISTINCT COLUMNS(* EXCLUDE (table_owner, table_name))),
                                     count(*) - count(COLUMNS(* EXCLUDE (table_owner, table_name)))]
    FROM source_rows
    GROUP BY table_owner, table_name
), profiles AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (table_owner, table_name)) INTO NAME field_name VALUE figures
)
SELECT table_owner, table_name, field_name, field_no, usable, coalesce(source_count, 0) AS row_count,
    if(usable, coalesce(figures[1], 0), NULL) AS distinct_values,
    if(usable, coalesce(figures[2], 0), NULL) AS null_values
FROM fields
LEFT JOIN side_counts USING (table_owner, table_name)
LEFT JOIN profiles USING (table_owner, table_name, field_name)
