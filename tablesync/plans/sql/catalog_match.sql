-- uses: dataset_settings, candidate_names
SELECT table_owner, table_name, first(m.catalog_id ORDER BY m.candidate_no, m.catalog_id) AS catalog_id,
    min(m.candidate_no) AS candidate_no, first(candidate ORDER BY m.candidate_no) AS matched_name,
    count(DISTINCT m.catalog_id) AS matches
FROM dataset_settings
LEFT JOIN (FROM candidate_names JOIN catalog_records ON lower(source_path) = candidate) m
    USING (table_owner, table_name)
GROUP BY ALL
