-- uses: dataset_settings
-- The six names under which each dataset may have been entered in the catalogue.
SELECT table_owner, table_name, unnest([1, 2, 3, 4, 5, 6]) AS candidate_no,
    unnest(['hub.' || a, a, b, 'hub.' || b, 'hub.' || v, v]) || '.' || table_name AS candidate
FROM (
    SELECT *, lower(table_owner) AS a, lower(viewer_schema) AS v,
        if(starts_with(a, 'viewer_'), split_part(a, 'viewer_', 2), 'viewer_' || a) AS b
    FROM dataset_settings
)
