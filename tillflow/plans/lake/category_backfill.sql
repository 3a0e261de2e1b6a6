WITH usual AS (
    SELECT product, category, count(*) / sum(count(*)) OVER (PARTITION BY product) AS agreement
    FROM purchase_lake
    WHERE category <> 'Unknown' AND product NOT IN ('Unknown', '')
    GROUP BY product, category
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1
)
SELECT purchase_id, "timestamp", product, usual.category, agreement
FROM purchase_lake JOIN usual USING (product)
WHERE purchase_lake.category = 'Unknown'
