-- uses: dataset_settings, config_values
WITH exported AS (
    SELECT table_schema AS viewer_schema, table_name, list(column_name ORDER BY ordinal_position, column_name) AS names
    FROM (SELECT DISTINCT * FROM column_catalog)
    WHERE column_name IN ('record_id', 'address', 'category', 'status', 'amount', 'reading', 'is_active',
        'opened_on', 'edited_at', 'attrs', 'keywords', 'notes', 'shape')
    GROUP BY ALL
)
SELECT table_owner, table_name, array_to_string(names, ',') AS header,
    if('record_id' IN names, record_id, NULL) AS record_id, if('address' IN names, address, NULL) AS address,
    if('category' IN names, category, NULL) AS category, if('status' IN names, status, NULL) AS status,
    if('amount' IN names, amount, NULL) AS amount, if('reading' IN names, reading, NULL) AS reading,
    if('is_active' IN names, is_active, NULL) AS is_active, if('opened_on' IN names, opened_on, NULL) AS opened_on,
    if('edited_at' IN names, edited_at, NULL) AS edited_at, if('attrs' IN names, attrs, NULL) AS attrs,
    if('keywords' IN names, keywords, NULL) AS keywords, if('notes' IN names, notes, NULL) AS notes,
    if('shape' IN names, shape, NULL) AS shape
FROM dataset_settings
JOIN config_values USING (file_path)
JOIN exported USING (viewer_schema, table_name)
JOIN viewer_rows USING (table_owner, table_name)
WHERE 'opendata_s3_upload' IN set_keys
