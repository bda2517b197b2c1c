-- A byte goes if it lies in a 50-byte string that also starts in a document with a smaller id. Null ids come last.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, rank() OVER (ORDER BY doc_id NULLS LAST) AS seniority,
           encode(coalesce(text, '')) AS bytes
    FROM documents
),
strings AS (
    SELECT doc, seniority, place, bytes[place:place] AS byte, bytes[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM docs)
),
judged AS (
    SELECT doc, place, byte,
           octet_length(string) = 50 AND seniority > min(seniority) OVER (PARTITION BY string) AS repeated
    FROM strings
),
marked AS (
    SELECT doc, place, byte, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
),
spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens_span FROM marked
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM docs LEFT JOIN spans USING (doc)
GROUP BY doc, doc_id
