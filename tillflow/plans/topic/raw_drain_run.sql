SELECT * EXCLUDE (sent_at), max(msg_offset) OVER (PARTITION BY msg_partition) + 1 AS next_offset
FROM (
    SELECT * FROM ${undrained_messages}
    ORDER BY row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset), msg_partition
    LIMIT 200
)
