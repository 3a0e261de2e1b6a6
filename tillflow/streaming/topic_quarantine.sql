SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN purchase_id IS NULL THEN 'no_id'
        WHEN event_at IS NULL THEN 'bad_timestamp'
        WHEN sent_price IS NULL THEN 'bad_price'
        WHEN quantity IS NULL THEN 'bad_quantity'
    END AS reason,
    payload
FROM ${topic_messages}
WHERE reason IS NOT NULL
