WITH arrivals AS (
    SELECT
        ((sent_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Madrid') + INTERVAL 12 HOUR)::DATE
            AS run_date,
        purchase_date,
        amount
    FROM ${topic_messages}
    WHERE purchase_date IS NOT NULL
),
runs AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM arrivals
),
judged AS (
    SELECT
        *,
        (SELECT max(purchase_date) FROM arrivals AS seen WHERE seen.run_date < runs.run_date)
            AS resumes_from
    FROM runs LEFT JOIN arrivals USING (run_date)
)
SELECT
    run_date,
    resumes_from,
    count(purchase_date) AS messages,
    count(*) FILTER (purchase_date < resumes_from) AS missed_messages,
    coalesce(sum(amount) FILTER (purchase_date < resumes_from), 0)::DOUBLE AS missed_revenue,
    greatest(max(resumes_from - purchase_date), 0)::INT AS lookback_needed
FROM judged
GROUP BY ALL
