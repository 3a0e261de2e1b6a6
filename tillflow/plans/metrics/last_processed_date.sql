-- The daily job's stored date; null if it is missing or unreadable.
SELECT try_cast(regexp_extract(max(last_date), '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE)
FROM metrics_state
WHERE job_name = 'daily_metrics'
