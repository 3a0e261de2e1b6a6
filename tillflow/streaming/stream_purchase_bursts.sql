SELECT DISTINCT
    user_id,
    event_at,
    count(DISTINCT purchase_id) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_at) RANGE 299999999 PRECEDING
    ) AS purchases
FROM ${topic_messages}
WHERE event_at IS NOT NULL AND user_id IS NOT NULL AND purchase_id IS NOT NULL
QUALIFY purchases >= 5
