WITH candidates AS (
    SELECT *, 'index' AS origin FROM purchase_index
    UNION ALL BY NAME
    SELECT * EXCLUDE (price), 'topic' AS origin, amount::DOUBLE AS total_amount
    FROM ${topic_messages}
)
SELECT
    purchase_id,
    origin AS source,
    coalesce("timestamp", 'Unknown') AS "timestamp",
    coalesce(user_id, 'Unknown') AS user_id,
    quantity,
    total_amount
FROM candidates
WHERE purchase_id <> 'Unknown'
QUALIFY row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY origin DESC, sent_at DESC, msg_partition DESC, msg_offset DESC, doc_key DESC
) = 1
