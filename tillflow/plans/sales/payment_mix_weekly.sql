WITH shares AS (
    SELECT
        date_trunc('week', purchase_date)::DATE AS week_start,
        device_type,
        payment_method,
        count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start, device_type) AS share
    FROM ${lake_rows}
    WHERE purchase_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    *,
    (
        SELECT sum(if(earlier.payment_method = shares.payment_method, earlier.share, 0))
        FROM shares AS earlier
        WHERE earlier.week_start = shares.week_start - 7
            AND earlier.device_type = shares.device_type
    ) AS previous_share
FROM shares
