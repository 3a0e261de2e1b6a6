-- The lake's columns for the documents of `source`, with the sent price for the varied one.
SELECT
    doc_key,
    coalesce(purchase_id, 'Unknown') AS purchase_id,
    coalesce("timestamp", 'Unknown') AS "timestamp",
    coalesce(user_id, 'Unknown') AS user_id,
    coalesce(tidy_product, 'Unknown') AS product,
    coalesce(tidy_category, 'Unknown') AS category,
    sent_price::DOUBLE AS sent_price,
    quantity,
    coalesce(country, 'Unknown') AS country,
    coalesce(payment_method, 'Unknown') AS payment_method,
    coalesce(device_type, 'Unknown') AS device_type,
    year(purchase_date)::INT AS year,
    month(purchase_date)::INT AS month,
    coalesce(monthname(clock), 'Unknown') AS month_string,
    day(purchase_date)::INT AS day,
    hour(clock)::INT AS hour,
    coalesce(dayname(clock), 'Unknown') AS day_of_week,
    amount::DOUBLE AS total_amount
FROM (
    SELECT *, event_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Madrid' AS clock
    FROM ${valued_documents}
)
