SELECT
    msg_partition,
    count(*) AS messages,
    count(msg_key) AS keyed_messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) / avg(count(*)) OVER () AS load
FROM purchase_topic
GROUP BY msg_partition
