-- uses: dataset_settings, wanted_grantees, grant_plan, grant_chain_depth
WITH RECURSIVE read_grants AS (
    SELECT table_owner, d.table_name, tableowner, grantor, grantee, is_grantable
    FROM dataset_settings d
    JOIN table_catalog ON schemaname = viewer_schema AND tablename = d.table_name
    JOIN table_grants g ON g.table_schema = viewer_schema AND g.table_name = d.table_name
    WHERE privilege_type = 'SELECT'
), remaining AS (
    FROM read_grants ANTI JOIN (FROM grant_plan WHERE action = 'revoke') USING (table_owner, table_name, grantee)
), reached AS (
    SELECT * FROM remaining WHERE grantor = tableowner
    UNION
    SELECT g.*
    FROM reached r
    JOIN remaining g ON g.table_owner = r.table_owner AND g.table_name = r.table_name AND g.grantor = r.grantee
    WHERE r.is_grantable = 'YES'
)
SELECT w.table_owner, w.table_name, w.grantee, depth AS depth_before, granted_by
FROM (FROM wanted_grantees ANTI JOIN reached USING (table_owner, table_name, grantee)) w
JOIN grant_chain_depth c ON c.table_schema = w.viewer_schema AND c.table_name = w.table_name AND c.grantee = w.grantee
WHERE depth IS NOT NULL
