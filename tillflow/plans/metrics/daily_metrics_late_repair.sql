WITH purchases AS (
    SELECT * FROM ${lake_rows}
    WHERE purchase_date < coalesce(${last_processed_date}, purchase_date + 1)
)
SELECT
    computed.*,
    CASE WHEN held.doc_id IS NULL THEN 'insert' ELSE 'update' END AS action,
    held.total_revenue AS stored_revenue,
    held.orders_count AS stored_orders
FROM ${day_documents} AS computed
LEFT JOIN daily_metrics_store AS held ON held.doc_id = computed.doc_id
WHERE computed.total_revenue IS DISTINCT FROM held.total_revenue
    OR computed.average_revenue IS DISTINCT FROM held.average_revenue
    OR computed.total_quantity IS DISTINCT FROM held.total_quantity
    OR computed.average_quantity IS DISTINCT FROM held.average_quantity
    OR computed.orders_count IS DISTINCT FROM held.orders_count
    OR computed.distinct_users IS DISTINCT FROM held.distinct_users
