SELECT
    country,
    max(event_at) FILTER (event_at <= TIMESTAMP '2026-03-31 09:00:00') AS last_event_at,
    (epoch_us(TIMESTAMP '2026-03-31 09:00:00') - epoch_us(last_event_at)) / 1e6 AS age_seconds,
    coalesce(age_seconds < 300, false) AS fresh
FROM ${lake_rows}
GROUP BY country
