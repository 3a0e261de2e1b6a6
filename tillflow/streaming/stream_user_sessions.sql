WITH paused AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) AS pause
    FROM ${topic_messages}
    WHERE event_at IS NOT NULL AND user_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_at)
            AS number
    FROM paused
)
SELECT
    user_id,
    min(event_at) AS session_start,
    max(event_at) AS session_end,
    count(*) AS messages,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY user_id, number
