-- uses: dataset_settings
WITH services AS (
    SELECT *, row_number() OVER (ORDER BY created_at, item_id) AS recency
    FROM portal_items WHERE item_type = 'Feature Service'
), compared AS (
    SELECT table_owner, table_name, portal_name, item_id, recency, service_name = portal_name AS by_service,
        lower(title) = lower(portal_name) AS is_exact,
        is_exact OR list_contains(string_split(lower(title), ' '), lower(portal_name)) AS is_hit
    FROM dataset_settings
    LEFT JOIN services ON service_name = portal_name OR contains(lower(title), lower(portal_name))
    WHERE to_portal
), found AS (
    SELECT table_owner, table_name, portal_name, count(*) FILTER (is_hit) AS title_hits,
        arg_max(item_id, recency) FILTER (by_service) AS service_item,
        arg_max(item_id, recency) FILTER (is_exact) AS exact_item, max(item_id) FILTER (is_hit) AS hit_item
    FROM compared GROUP BY ALL
)
SELECT table_owner, table_name, portal_name,
    CASE WHEN service_item IS NOT NULL THEN 'service' WHEN title_hits = 0 THEN 'not_found'
         WHEN title_hits = 1 THEN 'only_title' WHEN exact_item IS NOT NULL THEN 'exact_title'
         ELSE 'ambiguous' END AS method,
    CASE method WHEN 'service' THEN service_item WHEN 'only_title' THEN hit_item ELSE exact_item END AS item_id,
    if(method = 'service', NULL, title_hits) AS hits
FROM found
