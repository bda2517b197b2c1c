-- uses: catalog_match, due_runs
SELECT m.table_owner, m.table_name, run_id, if(catalog_id IS NULL, 'no_record', 'stamped') AS outcome, catalog_id,
    if(catalog_id IS NULL, NULL, '2024-11-11T07:00:00Z') AS stamp, '{"field_202":"' || stamp || '"}' AS payload
FROM catalog_match m JOIN due_runs r ON r.table_owner = lower(m.table_owner) AND r.table_name = m.table_name
WHERE different
