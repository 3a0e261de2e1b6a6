WITH purchases AS (SELECT date_trunc('hour', event_at) AS hour_start FROM ${lake_rows}),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM purchases
),
counts AS (
    SELECT hours.hour_start, count(purchases.hour_start) AS row_count
    FROM hours LEFT JOIN purchases USING (hour_start)
    GROUP BY hours.hour_start
),
history AS (
    SELECT hour_start + to_days(unnest(range(1, 15))::INT) AS hour_start, row_count AS earlier
    FROM counts
)
SELECT
    hour_start,
    row_count,
    avg(earlier) AS expected,
    stddev_samp(earlier) AS deviation,
    (row_count - expected) / nullif(deviation, 0) AS z_score
FROM counts JOIN history USING (hour_start)
GROUP BY hour_start, row_count
HAVING count(*) = 14
