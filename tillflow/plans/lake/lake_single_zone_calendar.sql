SELECT
    purchase_id,
    "timestamp",
    year(clock)::INT AS year,
    month(clock)::INT AS month,
    coalesce(monthname(clock), 'Unknown') AS month_string,
    day(clock)::INT AS day,
    hour(clock)::INT AS hour,
    coalesce(dayname(clock), 'Unknown') AS day_of_week,
    total_amount,
    [year(clock), month(clock), day(clock), hour(clock)]
        IS DISTINCT FROM [held.year, held.month, held.day, held.hour] AS moved
FROM (
    SELECT *, event_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Madrid' AS clock FROM ${lake_rows}
) AS held
