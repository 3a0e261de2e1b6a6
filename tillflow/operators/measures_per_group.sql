-- The six measures of a relation `grouped` per `group_key`. Means are rounded in whole numbers.
SELECT
    group_key,
    cents::DOUBLE / 100 AS total_revenue,
    (sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)))::DOUBLE / 100 AS average_revenue,
    items::BIGINT AS total_quantity,
    (sign(items) * ((200 * abs(items) + counted) // (2 * counted)))::DOUBLE / 100
        AS average_quantity,
    orders_count,
    distinct_users
FROM (
    SELECT
        group_key,
        (sum(amount) * 100)::HUGEINT AS cents,
        count(amount) AS amounts,
        sum(quantity) AS items,
        count(quantity) AS counted,
        count(DISTINCT coalesce(purchase_id, 'Unknown')) AS orders_count,
        count(DISTINCT coalesce(user_id, 'Unknown')) AS distinct_users
    FROM grouped
    GROUP BY group_key
)
