-- uses: publication_run, catalog_match
SELECT table_owner, table_name, state, published_rows,
    CASE WHEN state NOT IN ('finished', 'failed_metadata') THEN 'not_reached' WHEN NOT different THEN 'unchanged'
         WHEN m.catalog_id IS NULL THEN 'no_record' ELSE 'stamped' END AS outcome,
    if(outcome = 'stamped', m.catalog_id, NULL) AS catalog_id,
    if(outcome = 'stamped', '{"field_202":"2024-11-11T07:00:00Z"}', NULL) AS payload, data_last_updated
FROM publication_run JOIN catalog_match m USING (table_owner, table_name)
