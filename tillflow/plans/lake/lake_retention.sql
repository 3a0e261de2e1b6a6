SELECT
    purchase_date,
    if(
        purchase_date < DATE '2026-03-16'
            AND purchase_date < ${last_processed_date}
            AND purchase_date::TEXT IN (SELECT doc_id FROM daily_metrics_store),
        'archive',
        'lake'
    ) AS location,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM ${lake_rows}
GROUP BY purchase_date
