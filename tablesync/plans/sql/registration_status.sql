-- uses: dataset_settings
SELECT *,
    CASE WHEN in_registry AND in_items THEN 'registered' WHEN in_registry THEN 'registry_only'
         WHEN in_items THEN 'items_only' ELSE 'unregistered' END AS registration
FROM (
    SELECT table_owner, table_name,
        EXISTS (FROM geo_registry r WHERE r.table_schema = d.table_owner AND lower(r.table_name) = d.table_name)
            AS in_registry,
        EXISTS (FROM geo_items WHERE lower(item_name) = 'hub.' || table_owner || '.' || table_name) AS in_items
    FROM dataset_settings d
)
