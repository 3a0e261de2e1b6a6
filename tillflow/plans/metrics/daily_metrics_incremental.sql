WITH purchases AS (
    SELECT * FROM ${lake_rows}
    WHERE purchase_date >= coalesce(${last_processed_date}, purchase_date)
),
computed AS ${day_documents}
SELECT * FROM computed
UNION ALL BY NAME
SELECT * FROM daily_metrics_store ANTI JOIN computed USING (doc_id)
