-- uses: catalog_match, candidate_names
SELECT table_owner, table_name, r.catalog_id, suggested_path, levenshtein(suggested_path, candidate)::INT AS distance
FROM catalog_match m
JOIN candidate_names USING (table_owner, table_name)
JOIN (SELECT catalog_id, trim(lower(source_path), ' ') AS suggested_path FROM catalog_records) r
    ON length(suggested_path) BETWEEN length(candidate) - 2 AND length(candidate) + 2
WHERE m.catalog_id IS NULL AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY table_owner, table_name ORDER BY distance, r.catalog_id, suggested_path) = 1
