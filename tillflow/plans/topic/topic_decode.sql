SELECT
    msg_partition, msg_offset, sent_at, readable, purchase_id, "timestamp", user_id, product,
    category, price, quantity, country, payment_method, device_type
FROM ${topic_messages}
