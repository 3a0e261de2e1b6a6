SELECT
    purchase_id,
    msg_partition,
    msg_offset,
    coalesce(user_id, 'Unknown') AS user_id,
    purchase_date,
    quantity,
    amount::DOUBLE AS total_amount
FROM ${topic_messages}
WHERE purchase_id <> 'Unknown' AND purchase_id NOT IN (SELECT purchase_id FROM purchase_lake)
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY sent_at, msg_partition, msg_offset) = 1
