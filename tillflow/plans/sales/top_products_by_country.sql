SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY coalesce(sum(amount), 0) DESC, product)::INT
        AS place,
    product,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM ${lake_rows}
WHERE product <> 'Unknown'
GROUP BY country, product
QUALIFY place <= 10
