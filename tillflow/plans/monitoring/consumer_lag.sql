WITH readers AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id
    FROM purchase_topic
),
furthest AS (
    SELECT group_id, msg_partition, max(next_offset) AS highest FROM consumer_commits GROUP BY ALL
)
SELECT
    group_id,
    msg_partition,
    committed_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (msg_offset >= coalesce(committed_offset, msg_offset)) AS pending,
    min(sent_at AT TIME ZONE 'UTC') FILTER (msg_offset >= coalesce(committed_offset, msg_offset))
        AS oldest_pending_at,
    coalesce(highest > committed_offset, false) AS set_back
FROM readers
LEFT JOIN ${committed_positions} USING (group_id, msg_partition)
LEFT JOIN furthest USING (group_id, msg_partition)
GROUP BY ALL
