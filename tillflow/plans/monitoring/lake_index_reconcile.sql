WITH in_lake AS (
    SELECT purchase_id, count(*) AS copies, sum(total_amount::DECIMAL(18, 2)) AS amount
    FROM purchase_lake
    WHERE try(make_date(year, month, day)) >= DATE '2026-03-16'
    GROUP BY purchase_id
),
in_index AS (
    SELECT purchase_id, count(*) AS copies, sum(total_amount::DECIMAL(18, 2)) AS amount
    FROM purchase_index
    WHERE try(make_date(year, month, day)) >= DATE '2026-03-16'
    GROUP BY purchase_id
),
compared AS (
    SELECT
        purchase_id,
        coalesce(in_lake.copies, 0) AS lake_rows,
        coalesce(in_index.copies, 0) AS index_rows,
        coalesce(in_lake.amount, 0)::DOUBLE AS lake_amount,
        coalesce(in_index.amount, 0)::DOUBLE AS index_amount
    FROM in_lake FULL JOIN in_index USING (purchase_id)
)
SELECT
    purchase_id,
    CASE
        WHEN index_rows = 0 THEN 'missing_in_index'
        WHEN lake_rows = 0 THEN 'missing_in_lake'
        WHEN lake_rows <> index_rows THEN 'count_differs'
        ELSE 'amount_differs'
    END AS status,
    * EXCLUDE (purchase_id)
FROM compared
WHERE lake_rows <> index_rows OR lake_amount <> index_amount
