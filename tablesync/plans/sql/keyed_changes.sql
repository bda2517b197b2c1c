-- uses: changed_keys, changed_values
SELECT table_owner, table_name, record_id, change_kind,
    string_agg(column_name, ',' ORDER BY position) AS changed_columns
FROM changed_keys LEFT JOIN changed_values USING (table_owner, table_name, record_id)
GROUP BY ALL
