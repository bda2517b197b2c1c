-- uses: dataset_settings, config_values, logged_facts
WITH crons AS (
    SELECT table_owner, table_name, regexp_split_to_array(
        if(texts['schedule_interval'] = '@daily', '0 0 * * *', trim(texts['schedule_interval'])), '\s+') AS f
    FROM dataset_settings JOIN config_values USING (file_path)
), fields AS (
    SELECT table_owner, table_name, unnest([1, 2, 3]) AS field_no, unnest([f[1], f[2], f[5]]) AS field,
        unnest([59, 23, 6]) AS highest
    FROM crons WHERE len(f) = 5 AND f[3] = '*' AND f[4] = '*'
), expanded AS (
    SELECT *, [[try_cast(n AS INT) FOR n IN string_split(piece, '-')] FOR piece IN string_split(field, ',')] AS spans
    FROM fields
), schedules AS (
    SELECT table_owner, table_name, list(CASE
        WHEN field = '*' THEN range(highest + 1)
        WHEN regexp_full_match(field, '\*/0*[1-9][0-9]*') THEN range(0, highest + 1, try_cast(field[3:] AS INT))
        WHEN regexp_full_match(field, '\d+(-\d+)?(,\d+(-\d+)?)*')
            AND list_bool_and([s[1] <= s[-1] AND s[-1] <= highest FOR s IN spans])
            THEN list_distinct(flatten([range(s[1], s[-1] + 1) FOR s IN spans])) END ORDER BY field_no) AS chosen
    FROM expanded GROUP BY ALL
), slots AS (
    SELECT table_owner, table_name, TIMESTAMP '2024-10-14' + to_days(d::INT) + to_hours(h) + to_minutes(m) AS slot
    FROM schedules, unnest(chosen[1]) AS minutes(m), unnest(chosen[2]) AS hours(h), unnest(range(28)) AS days(d)
    WHERE list_contains(chosen[3], dayofweek(slot))
), served AS (
    SELECT *, EXISTS (
        FROM logged_facts f
        WHERE f.table_owner = lower(s.table_owner) AND f.table_name = s.table_name
            AND run_id = 'scheduled__' || strftime(slot, '%Y-%m-%dT%H:%M:%S') || '+00:00') AS has_run
    FROM slots s
)
SELECT table_owner, table_name, count(*) AS slots, count(*) FILTER (NOT has_run) AS missed,
    timezone('UTC', max(slot) FILTER (NOT has_run)) AS last_missed
FROM served
GROUP BY ALL
