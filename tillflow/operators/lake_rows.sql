-- Every lake row with its date, its event time and its amount as a decimal.
WITH stamped AS (SELECT * FROM purchase_lake)
SELECT
    *,
    try(make_date(year, month, day)) AS purchase_date,
    total_amount::DECIMAL(18, 2) AS amount
FROM ${event_times}
