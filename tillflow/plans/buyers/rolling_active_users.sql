WITH visits AS (
    SELECT DISTINCT
        user_id,
        purchase_date AS visited,
        min(purchase_date) OVER (PARTITION BY user_id) AS first_visit
    FROM ${buyer_rows}
),
days AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE
        AS purchase_date
    FROM visits
)
SELECT
    purchase_date,
    count(DISTINCT user_id) FILTER (visited = purchase_date) AS users_1d,
    count(DISTINCT user_id) FILTER (visited > purchase_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_visit = purchase_date) AS new_users
FROM days LEFT JOIN visits ON visited BETWEEN purchase_date - 27 AND purchase_date
GROUP BY purchase_date
