-- The sales of known products with their unit price, rounded half-up to cents.
SELECT *, (((amount * 200)::BIGINT + quantity) // (2 * quantity::BIGINT)) / 100 AS unit_price
FROM ${lake_rows}
WHERE product <> 'Unknown' AND total_amount > 0 AND quantity > 0
