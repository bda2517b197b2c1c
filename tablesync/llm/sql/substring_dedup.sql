-- A word goes if it lies in 13 words that also follow each other in a document with a smaller id. Null ids come last.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, rank() OVER (ORDER BY doc_id NULLS LAST) AS seniority,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
passages AS (
    SELECT doc, seniority, place, word, list(word) OVER ahead AS passage
    FROM (SELECT doc, seniority, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs)
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT doc, place, word, len(passage) = 13 AND seniority > min(seniority) OVER (PARTITION BY passage) AS repeated
    FROM passages
),
marked AS (
    SELECT doc, place, word, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id,
       count(place) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
