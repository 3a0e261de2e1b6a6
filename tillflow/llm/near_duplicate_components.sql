WITH RECURSIVE texts AS (SELECT doc_id, text FROM documents),
split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM ${lowered_texts}
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first : first + 2], ' ') AS shingle
    FROM (SELECT *, generate_subscripts(words, 1) AS first FROM split)
    WHERE first = 1 OR first + 2 <= len(words)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id,
    component_id = doc_id AS kept
FROM reachable
GROUP BY doc_id
