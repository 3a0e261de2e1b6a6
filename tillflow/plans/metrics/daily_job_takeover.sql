SELECT
    * EXCLUDE (doc_id, resume_date),
    doc_id,
    resume_date,
    coalesce(try(make_date(year, month, day)) < resume_date, false) AS settled
FROM (SELECT *, ${last_processed_date} AS resume_date FROM daily_metrics_store)
