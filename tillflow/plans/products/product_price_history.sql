WITH daily AS (
    SELECT product, purchase_date, unit_price
    FROM ${unit_prices}
    WHERE purchase_date IS NOT NULL
    GROUP BY product, purchase_date, unit_price
    QUALIFY row_number() OVER (
        PARTITION BY product, purchase_date ORDER BY count(*) DESC, unit_price
    ) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product ORDER BY purchase_date)
            - row_number() OVER (PARTITION BY product, unit_price ORDER BY purchase_date) AS run
    FROM daily
)
SELECT
    product,
    min(purchase_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY product ORDER BY valid_from) AS valid_to,
    unit_price,
    count(*) AS selling_days
FROM runs
GROUP BY product, unit_price, run
