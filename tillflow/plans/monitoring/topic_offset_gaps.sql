SELECT
    msg_partition,
    lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count,
    lag(sent_at AT TIME ZONE 'UTC') OVER by_offset AS sent_before,
    sent_at AT TIME ZONE 'UTC' AS sent_after
FROM purchase_topic
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
