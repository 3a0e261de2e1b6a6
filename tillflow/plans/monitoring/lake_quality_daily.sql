WITH flags AS (
    SELECT
        purchase_date,
        COLUMNS(
            '^(purchase_id|timestamp|user_id|product|category|country|payment_method|device_type)$'
        ) = 'Unknown',
        COLUMNS('^(price|quantity|total_amount)$') IS NULL
    FROM ${lake_rows}
)
SELECT
    purchase_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (missing) AS missing_count,
    avg(missing::INT) AS missing_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (purchase_date)) INTO NAME column_name VALUE missing)
GROUP BY ALL
