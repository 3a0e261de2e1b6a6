WITH buyers AS (
    SELECT
        user_id,
        (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
        count(DISTINCT purchase_id) AS orders_count,
        coalesce(sum(amount), 0)::DOUBLE AS revenue,
        count(*) OVER () AS everyone
    FROM ${buyer_rows}
    GROUP BY user_id
)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // everyone)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // everyone)::INT AS money_score
FROM buyers
