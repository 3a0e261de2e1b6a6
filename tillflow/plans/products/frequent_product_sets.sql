-- A set can only be frequent if it is so without its last member.
WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, purchase_date) AS basket, product
    FROM ${buyer_rows}
    WHERE product <> 'Unknown'
),
bar AS (SELECT max(basket) AS all_baskets, greatest(3, max(basket) / 1000) AS needed FROM items),
pairs AS (
    SELECT
        basket,
        [one.product, items.product] AS members,
        count(*) OVER (PARTITION BY members) AS n
    FROM items AS one JOIN items USING (basket)
    WHERE one.product < items.product
    QUALIFY n >= (SELECT needed FROM bar)
),
triples AS (
    SELECT basket, members || [product] AS grown, count(*) OVER (PARTITION BY grown) AS holders
    FROM pairs JOIN items USING (basket)
    WHERE members[2] < product
    QUALIFY holders >= (SELECT needed FROM bar)
),
quadruples AS (
    SELECT basket, grown || [product] AS members, count(*) OVER (PARTITION BY members) AS n
    FROM triples JOIN items USING (basket)
    WHERE grown[3] < product
    QUALIFY n >= (SELECT needed FROM bar)
)
SELECT DISTINCT
    members[1] AS product_1,
    members[2] AS product_2,
    members[3] AS product_3,
    members[4] AS product_4,
    len(members)::INT AS set_size,
    n AS baskets,
    n / (SELECT all_baskets FROM bar) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
