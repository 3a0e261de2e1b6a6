WITH grouped AS (
    SELECT *, {'grain': grain, 'period_start': date_trunc(grain, purchase_date)::DATE} AS group_key
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM ${lake_rows})
    WHERE purchase_date IS NOT NULL
)
SELECT unnest(group_key), * EXCLUDE (group_key) FROM ${measures_per_group}
