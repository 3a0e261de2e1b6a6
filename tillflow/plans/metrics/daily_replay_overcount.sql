WITH marked AS (
    SELECT
        *,
        purchase_id <> 'Unknown' AND row_number() OVER (
            PARTITION BY purchase_id, "timestamp", user_id, product, category, quantity, country,
                payment_method, device_type, purchase_date, month_string, hour, day_of_week,
                total_amount
        ) > 1 AS surplus
    FROM ${lake_rows}
    WHERE purchase_date IS NOT NULL
)
SELECT
    purchase_date,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(*) FILTER (surplus) AS surplus_rows,
    coalesce(sum(amount) FILTER (surplus), 0)::DOUBLE AS surplus_revenue,
    coalesce(sum(quantity) FILTER (surplus), 0)::BIGINT AS surplus_quantity,
    coalesce(sum(amount) FILTER (NOT surplus), 0)::DOUBLE AS net_revenue
FROM marked
GROUP BY purchase_date
