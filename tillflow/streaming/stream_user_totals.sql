SELECT
    user_id,
    count(*) - count(sent_at) AS lake_rows,
    count(sent_at) AS new_messages,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    max(sent_at) AS last_sent_at
FROM (
    SELECT user_id, amount, NULL AS sent_at FROM ${lake_rows}
    UNION ALL
    SELECT user_id, amount, sent_at
    FROM ${topic_messages}
    ANTI JOIN (FROM purchase_lake WHERE purchase_id <> 'Unknown') USING (purchase_id)
)
WHERE user_id <> 'Unknown'
GROUP BY user_id
