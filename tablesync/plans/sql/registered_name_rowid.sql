-- uses: registration_status
SELECT *,
    CASE WHEN registered_name IS NULL THEN 'no_name'
         WHEN lower(rowid_column) IS DISTINCT FROM 'objectid' THEN 'bad_rowid' END AS problem
FROM (
    SELECT table_owner, table_name,
        (SELECT regexp_extract_all(definition, '<Name>(.*?)</Name>', 1)[1] FROM geo_items
         WHERE lower(item_name) = 'hub.' || table_owner || '.' || table_name
         ORDER BY objectid LIMIT 1) AS registered_name,
        (SELECT rowid_column FROM geo_registry r WHERE r.table_schema = d.table_owner AND r.table_name = d.table_name
         ORDER BY registration_id LIMIT 1) AS rowid_column
    FROM registration_status d
    WHERE registration = 'registered'
)
