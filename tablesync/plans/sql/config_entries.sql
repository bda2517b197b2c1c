-- The top-level entries of each config file, read line by line. This covers flat YAML with quotes,
-- comments, flow lists and indented blocks, and is independent of the parser that the jobs use.
WITH found AS (
    SELECT file_path, regexp_extract_all(replace(body, chr(13), ''), '(?m)^\w+:(?: .*)?$(?:\n +\S.*)*') AS entries
    FROM config_files
), parts AS (
    SELECT file_path, position, split_part(entry, ':', 1) AS key, contains(entry, chr(10)) AS has_block,
        trim(regexp_extract(entry, '^\w+: *("(?:[^"\\\n]|\\.)*"|''[^''\n]*''|[^#\n]*)', 1)) AS raw
    FROM (SELECT file_path, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM found)
), typed AS (
    SELECT file_path, key, position,
        CASE WHEN has_block THEN 'other'
             WHEN lower(raw) IN ('', '~', 'null') THEN 'null'
             WHEN lower(raw) IN ('false', 'no', 'off', '[]', '{}') THEN 'unset'
             WHEN lower(raw) IN ('true', 'yes', 'on') OR regexp_full_match(raw, '\[.*\]|\{.*\}') THEN 'other'
             WHEN regexp_full_match(raw, '-?[0-9]+') THEN 'integer'
             WHEN regexp_full_match(raw, '".*"|''.*''') THEN 'quoted'
             WHEN regexp_matches(raw, '^["''*\[{]|: ') THEN 'broken'
             ELSE 'plain' END AS kind,
        CASE kind WHEN 'quoted' THEN raw[2:-2] WHEN 'plain' THEN raw END AS text,
        if(kind = 'integer', try_cast(raw AS BIGINT), NULL) AS number,
        coalesce(text <> '', number <> 0, kind = 'other') AS is_set
    FROM parts
)
SELECT file_path, key, kind, text, number, is_set,
    min(position) OVER (PARTITION BY file_path, key) AS first_position,
    bool_or(kind = 'broken') OVER (PARTITION BY file_path) AS file_is_broken
FROM typed
QUALIFY position = max(position) OVER (PARTITION BY file_path, key)
