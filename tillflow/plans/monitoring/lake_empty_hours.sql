SELECT
    lag(hour_start) OVER (ORDER BY hour_start) + INTERVAL 1 HOUR AS gap_start,
    hour_start AS gap_end,
    date_diff('hour', gap_start, hour_start) AS empty_hours
FROM (SELECT DISTINCT date_trunc('hour', event_at) AS hour_start FROM ${lake_rows})
QUALIFY empty_hours > 0
