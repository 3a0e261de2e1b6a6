WITH gaps AS (
    SELECT
        *,
        (purchase_date - lag(purchase_date) OVER by_day)::INT AS gap
    FROM (SELECT DISTINCT user_id, category, purchase_date FROM ${buyer_rows})
    WINDOW by_day AS (PARTITION BY user_id, category ORDER BY purchase_date)
)
SELECT
    category,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS interval_count,
    avg(gap) AS mean_days,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_days,
    list(gap ORDER BY gap NULLS LAST)[(9 * count(gap) + 9) // 10] AS p90_days
FROM gaps
GROUP BY category
