SELECT
    country,
    payment_method,
    device_type,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(DISTINCT purchase_id) AS orders_count,
    count(DISTINCT user_id) AS distinct_users
FROM ${lake_rows}
GROUP BY CUBE (country, payment_method, device_type)
HAVING count(*) > 0
