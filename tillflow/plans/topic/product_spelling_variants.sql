WITH spellings AS (
    SELECT tidy_product, product AS spelling, count(*) AS uses
    FROM ${topic_messages}
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT
    tidy_product AS product,
    sum(uses)::BIGINT AS messages,
    count(*) AS spellings,
    sum(if(spelling <> tidy_product, uses, 0))::BIGINT AS changed_messages,
    first(spelling ORDER BY uses DESC, spelling) AS top_spelling
FROM spellings
GROUP BY tidy_product
