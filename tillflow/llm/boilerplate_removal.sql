WITH lines AS (
    SELECT doc_id, source, generate_subscripts(own, 1) AS position, unnest(own) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS own FROM documents)
),
judged AS (
    SELECT
        *,
        trim(line, ' ' || chr(9) || chr(13)) AS bare,
        bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS is_boilerplate
    FROM lines
),
cleaned AS (
    SELECT
        doc_id,
        count(*) FILTER (is_boilerplate) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_boilerplate), '') AS text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
