-- uses: registered_name_rowid, table_existence, schema_gate, type_gate, row_count_drift, registration_status
WITH results(table_owner, table_name, precedence, check_name, code) AS (
    SELECT table_owner, table_name, 1, 'rowid', problem FROM registered_name_rowid
    UNION SELECT table_owner, table_name, 2, 'existence', problem FROM table_existence
    UNION SELECT table_owner, table_name, 3, 'schema', problem FROM schema_gate
    UNION SELECT table_owner, table_name, 4, 'types', 'bad_type' FROM type_gate WHERE gdb_version = '10.9.0.2.8'
    UNION SELECT table_owner, table_name, 5, 'counts', verdict FROM row_count_drift
        WHERE verdict IN ('empty_source', 'too_few', 'too_many')
    UNION SELECT table_owner, table_name, 6, 'registration', 'partial_registration' FROM registration_status
        WHERE registration IN ('registry_only', 'items_only')
)
SELECT table_owner, table_name,
    (row_number() OVER (PARTITION BY table_owner, table_name ORDER BY precedence))::INT AS finding_no, check_name, code
FROM results
WHERE code IS NOT NULL
