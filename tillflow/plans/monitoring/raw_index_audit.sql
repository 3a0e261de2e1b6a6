WITH expected AS (
    SELECT coalesce(purchase_id, 'no_id') AS purchase_id, count(*) AS copies
    FROM ${topic_messages} JOIN ${committed_positions} USING (msg_partition)
    WHERE group_id = 'raw_drain' AND msg_offset < committed_offset AND readable
    GROUP BY 1
),
source AS (SELECT * FROM raw_index),
landed AS (
    SELECT coalesce(purchase_id, 'no_id') AS purchase_id, count(*) AS copies
    FROM ${decoded_documents}
    GROUP BY 1
)
SELECT
    purchase_id,
    if(coalesce(landed.copies, 0) < expected.copies, 'lost', 'surplus') AS status,
    coalesce(expected.copies, 0) AS messages,
    coalesce(landed.copies, 0) AS document_count
FROM expected FULL JOIN landed USING (purchase_id)
WHERE messages <> document_count
