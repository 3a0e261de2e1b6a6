WITH usual AS (
    SELECT product, unit_price AS usual_price
    FROM ${unit_prices}
    GROUP BY product, unit_price
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, unit_price) = 1
)
SELECT
    msg_partition,
    msg_offset,
    purchase_id,
    usual.product,
    sent_price::DOUBLE AS sent_price,
    usual_price
FROM ${topic_messages} JOIN usual ON tidy_product = usual.product
WHERE sent_price > 2 * usual_price::DECIMAL(18, 2) OR 2 * sent_price < usual_price::DECIMAL(18, 2)
