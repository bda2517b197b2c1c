WITH RECURSIVE holdings AS (
    SELECT DISTINCT [table_owner, table_name] AS dataset, dense_rank() OVER (ORDER BY record_id, address, category,
        status, amount, reading, is_active, opened_on, edited_at, attrs, keywords, notes, shape) AS content_no
    FROM source_rows
    WHERE record_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS size FROM holdings
), linked AS (
    SELECT a.dataset, b.dataset AS partner
    FROM sized a JOIN sized b ON a.content_no = b.content_no AND a.dataset <> b.dataset
    GROUP BY ALL
    HAVING count(*) >= 5 AND count(*) * 2 >= min(least(a.size, b.size))
), relatives AS (
    SELECT dataset, dataset AS relative FROM linked
    UNION
    SELECT r.dataset, l.partner FROM relatives r JOIN linked l ON l.dataset = r.relative
)
SELECT dataset[1] AS table_owner, dataset[2] AS table_name, min(relative)[1] AS family_owner,
    min(relative)[2] AS family_table, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE linked.dataset = relatives.dataset) AS links
FROM relatives
GROUP BY dataset
