WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${lowered_texts}
),
windows AS (
    SELECT DISTINCT id AS item_id, size, words[first : first + size - 1] AS words
    FROM (
        SELECT *, least(len(words), 13) AS size, generate_subscripts(words, 1) AS first
        FROM split
        WHERE is_item
    )
    WHERE first + size - 1 <= len(words)
),
stretches AS (
    SELECT id, first, words[first : first + size - 1] AS words, size
    FROM (SELECT *, generate_subscripts(words, 1) AS first FROM split WHERE NOT is_item)
    JOIN (SELECT DISTINCT size FROM windows) ON first + size - 1 <= len(words)
),
hits AS (
    SELECT id, item_id::TEXT AS item, unnest(range(first, first + size)) AS position
    FROM stretches JOIN windows USING (words, size)
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, n_words
