-- The fact log with lower-cased names, and the kind of each row that is a fact of its run.
SELECT * REPLACE (lower(table_owner) AS table_owner, lower(table_name) AS table_name),
    [k FOR k IN ['ROW_COUNT', 'TABLE_DIFFERENT', 'XMIN']
        IF fact_key = lower(table_owner) || '_' || lower(table_name) || '__' || run_id || '_' || k][1] AS kind
FROM run_facts
