SELECT
    member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    member.key IN (
        'purchase_id', 'timestamp', 'user_id', 'product', 'category', 'price', 'quantity',
        'country', 'payment_method', 'device_type'
    ) AS declared,
    count(*) AS messages,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM (SELECT sent_at, if(readable, document, '{}') AS object FROM ${topic_messages}),
    json_each(object) AS member
GROUP BY ALL
