-- Brute force over all pairs, which only suits test data.
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS users
    FROM (SELECT DISTINCT user_id, product FROM purchase_lake)
    WHERE user_id <> 'Unknown' AND product <> 'Unknown'
)
SELECT
    one.product,
    row_number() OVER (PARTITION BY one.product ORDER BY count(*) DESC, other.product)::INT
        AS place,
    other.product AS other_product,
    count(*) AS shared_users,
    count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (one.users * other.users) AS lift
FROM owned AS one
JOIN owned AS other ON one.user_id = other.user_id AND one.product <> other.product
GROUP BY one.product, one.users, other.product, other.users
QUALIFY place <= 5
