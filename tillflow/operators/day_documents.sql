-- The daily metrics of a relation `purchases`.
WITH grouped AS (
    SELECT *, purchase_date AS group_key FROM purchases WHERE purchase_date IS NOT NULL
)
SELECT
    year(group_key)::INT AS year,
    month(group_key)::INT AS month,
    day(group_key)::INT AS day,
    * EXCLUDE (group_key),
    strftime(group_key, '%Y-%m-%d') AS doc_id
FROM ${measures_per_group}
