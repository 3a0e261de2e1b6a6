WITH streamed AS (
    SELECT purchase_date, purchase_id, user_id, quantity, amount FROM ${topic_messages}
),
purchases AS (
    SELECT * FROM streamed
    UNION ALL
    SELECT purchase_date, purchase_id, user_id, quantity, amount
    FROM ${lake_rows} SEMI JOIN streamed USING (purchase_date)
)
SELECT * FROM ${day_documents}
