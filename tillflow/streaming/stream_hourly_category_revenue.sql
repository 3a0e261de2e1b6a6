SELECT
    date_trunc('hour', event_at) AS window_start,
    coalesce(tidy_category, 'Unknown') AS category,
    count(*) AS messages,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM ${topic_messages}
WHERE event_at IS NOT NULL
GROUP BY 1, 2
