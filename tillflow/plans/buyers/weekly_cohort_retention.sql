WITH purchases AS (
    SELECT
        user_id,
        amount,
        date_trunc('week', purchase_date)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week,
        (monday - cohort_week) // 7 AS weeks_later,
        max(monday) OVER () AS last_monday
    FROM ${buyer_rows}
),
grid AS (
    SELECT
        cohort_week,
        count(DISTINCT user_id) AS cohort_size,
        unnest(generate_series(0, (max(last_monday) - cohort_week) // 7)) AS weeks_later
    FROM purchases
    GROUP BY cohort_week
)
SELECT
    cohort_week,
    weeks_later::INT AS weeks_later,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM grid LEFT JOIN purchases USING (cohort_week, weeks_later)
GROUP BY 1, 2, 3
