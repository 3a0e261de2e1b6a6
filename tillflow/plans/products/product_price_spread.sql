SELECT
    product,
    count(*) AS row_count,
    median(unit_price) AS median_unit_price,
    avg(price) AS mean_price,
    min(price / unit_price) AS min_factor,
    avg(price / unit_price) AS mean_factor,
    max(price / unit_price) AS max_factor
FROM (
    SELECT *, total_amount / quantity AS unit_price
    FROM purchase_lake
    WHERE price IS NOT NULL AND total_amount > 0 AND quantity > 0
)
GROUP BY product
