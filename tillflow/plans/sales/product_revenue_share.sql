WITH products AS (
    SELECT product, coalesce(sum(amount), 0) AS amount
    FROM ${lake_rows}
    WHERE product <> 'Unknown'
    GROUP BY product
)
SELECT
    product,
    row_number() OVER ranking AS place,
    amount::DOUBLE AS revenue,
    amount::DOUBLE / nullif(sum(amount) OVER (), 0) AS share,
    (sum(amount) OVER ranking)::DOUBLE / nullif(sum(amount) OVER (), 0) AS cumulative_share
FROM products
WINDOW ranking AS (ORDER BY amount DESC, product)
