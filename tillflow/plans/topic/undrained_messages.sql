-- The messages that the drain has yet to read.
SELECT msg_partition, msg_offset, sent_at, coalesce(purchase_id, 'no_id') AS purchase_id, payload
FROM ${topic_messages}
LEFT JOIN (SELECT * FROM ${committed_positions} WHERE group_id = 'raw_drain') USING (msg_partition)
WHERE msg_offset >= coalesce(committed_offset, msg_offset)
