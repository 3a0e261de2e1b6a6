WITH stored AS (
    SELECT 'index' AS sink, * FROM purchase_index
    UNION ALL BY NAME
    SELECT 'lake' AS sink, * FROM purchase_lake
),
active AS (
    SELECT user_id FROM stored WHERE try(make_date(year, month, day)) >= DATE '2026-03-24'
    UNION
    SELECT user_id FROM ${topic_messages}
)
SELECT * REPLACE (if(user_id IN (SELECT user_id FROM active), user_id, 'Unknown') AS user_id)
FROM stored
