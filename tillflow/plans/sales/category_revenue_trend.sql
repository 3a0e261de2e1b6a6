WITH purchases AS (SELECT * FROM ${lake_rows} WHERE purchase_date IS NOT NULL),
grid AS (
    SELECT
        category,
        unnest((
            SELECT generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)
            FROM purchases
        ))::DATE AS purchase_date
    FROM (SELECT DISTINCT category FROM purchases)
),
days AS (
    SELECT category, purchase_date, coalesce(sum(amount), 0) AS amount
    FROM grid LEFT JOIN purchases USING (category, purchase_date)
    GROUP BY ALL
)
SELECT
    category,
    purchase_date,
    amount::DOUBLE AS revenue,
    CASE WHEN count(*) OVER seven = 7 THEN (sum(amount) OVER seven)::DOUBLE / 7 END AS mean_7d,
    sum(amount) OVER (
        PARTITION BY category, date_trunc('month', purchase_date) ORDER BY purchase_date
    )::DOUBLE AS month_to_date,
    lag(amount, 7) OVER (PARTITION BY category ORDER BY purchase_date)::DOUBLE AS week_ago_revenue
FROM days
WINDOW seven AS (PARTITION BY category ORDER BY purchase_date ROWS 6 PRECEDING)
