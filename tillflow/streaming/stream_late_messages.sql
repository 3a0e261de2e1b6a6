SELECT
    msg_partition,
    msg_offset,
    purchase_id,
    event_at,
    max(event_at) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen_at,
    (epoch_us(newest_seen_at) - epoch_us(event_at)) / 1e6 AS behind_seconds
FROM ${topic_messages}
QUALIFY behind_seconds > 3600
