WITH RECURSIVE read_grants AS (
    SELECT g.*, tableowner
    FROM table_grants g JOIN table_catalog ON schemaname = table_schema AND tablename = table_name
    WHERE privilege_type = 'SELECT' AND grantee <> tableowner
), chains AS (
    SELECT table_schema, table_name, grantor, grantee, is_grantable, [grantee] AS roles
    FROM read_grants WHERE grantor = tableowner
    UNION ALL
    SELECT g.table_schema, g.table_name, g.grantor, g.grantee, g.is_grantable, list_append(roles, g.grantee)
    FROM chains c
    JOIN read_grants g ON g.table_schema = c.table_schema AND g.table_name = c.table_name AND g.grantor = c.grantee
    WHERE c.is_grantable = 'YES' AND NOT list_contains(roles, g.grantee)
)
SELECT table_schema, table_name, grantee, min(len(roles))::INT AS depth,
    first(chains.grantor ORDER BY len(roles), chains.grantor) AS granted_by
FROM read_grants LEFT JOIN chains USING (table_schema, table_name, grantee)
GROUP BY ALL
