SELECT
    purchase_id,
    count(*) AS messages,
    count(DISTINCT payload) AS versions,
    count(DISTINCT msg_partition) AS partition_count,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM ${topic_messages}
WHERE purchase_id IS NOT NULL
GROUP BY purchase_id
HAVING count(*) > 1
