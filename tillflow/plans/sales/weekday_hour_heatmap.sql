WITH grid AS (
    SELECT dayname(moment) AS day_of_week, hour(moment)::INT AS hour, isodow(moment)::INT AS number
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS any_week(moment)
)
SELECT
    day_of_week,
    hour,
    number AS weekday_number,
    count(purchase_id) AS row_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    row_count / nullif(sum(row_count) OVER (), 0) AS share
FROM grid LEFT JOIN ${lake_rows} USING (day_of_week, hour)
GROUP BY day_of_week, hour, number
