-- What the messages of the pending purchases decode to.
SELECT
    purchase_id,
    replace(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS "timestamp",
    user_id::VARCHAR AS user_id,
    product,
    category,
    price,
    quantity,
    country,
    payment_method,
    device_type
FROM pending_purchases
