-- Documents link if their sets of five-word shingles have a Jaccard similarity of 0.75 or more.
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           generate_series(1, greatest(len(words) - 4, least(len(words), 1))) AS places
    FROM lowered
),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           list_distinct([array_to_string(words[place:place + 4], ' ') FOR place IN places]) AS shingles
    FROM split
),
held AS MATERIALIZED (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
),
links AS MATERIALIZED (
    SELECT own.doc, other.doc AS partner
    FROM held AS own JOIN held AS other USING (shingle)
    GROUP BY own.doc, own.size, other.doc, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
),
reached AS (
    SELECT doc, doc_id AS origin FROM docs
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM docs JOIN (SELECT doc, min(origin) AS component_id FROM reached GROUP BY doc) USING (doc)
