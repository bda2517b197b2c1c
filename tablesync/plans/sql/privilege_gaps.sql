-- uses: wanted_grantees, held_privileges
SELECT table_owner, table_name, grantee, access_level,
    [p FOR p IN expected IF NOT list_contains(held, p)] AS lacking,
    [p FOR p IN held IF NOT list_contains(expected, p)] AS excess
FROM (
    SELECT *, if(access_level = 'select', ['SELECT'],
        ['DELETE', 'INSERT', 'REFERENCES', 'SELECT', 'TRIGGER', 'TRUNCATE', 'UPDATE']) AS expected
    FROM wanted_grantees JOIN held_privileges USING (table_owner, table_name, grantee)
)
WHERE held <> expected
