WITH grouped AS (
    SELECT *, {'doc_id': strftime(purchase_date, '%Y-%m-%d'), 'category': category} AS group_key
    FROM ${lake_rows}
    WHERE purchase_date IS NOT NULL
)
SELECT unnest(group_key), * EXCLUDE (group_key) FROM ${measures_per_group}
