-- The purchase fields in the JSON text `document` of a relation `source`.
WITH checked AS (
    SELECT *, CASE WHEN try(json_type(document)) = 'OBJECT' THEN document END AS object FROM source
)
SELECT
    * EXCLUDE (object),
    object IS NOT NULL AS readable,
    object ->> 'purchase_id' AS purchase_id,
    object ->> 'timestamp' AS "timestamp",
    object ->> 'user_id' AS user_id,
    object ->> 'product' AS product,
    object ->> 'category' AS category,
    object ->> 'price' AS price,
    CASE
        WHEN json_type(object, 'quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'quantity' AS INT)
    END AS quantity,
    object ->> 'country' AS country,
    object ->> 'payment_method' AS payment_method,
    object ->> 'device_type' AS device_type
FROM checked
