SELECT
    time_bucket(INTERVAL 5 MINUTE, event_at) - to_minutes(minutes_back) AS window_start,
    coalesce(country, 'Unknown') AS country,
    count(*) AS messages,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM ${topic_messages})
WHERE event_at IS NOT NULL
GROUP BY 1, 2
