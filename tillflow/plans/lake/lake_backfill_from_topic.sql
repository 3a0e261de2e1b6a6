SELECT purchase_date, count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (
    SELECT purchase_date, amount FROM ${lake_rows}
    WHERE purchase_date IS NULL OR purchase_date < DATE '2026-03-31'
    UNION ALL
    SELECT purchase_date, amount FROM ${topic_messages} WHERE purchase_date >= DATE '2026-03-31'
)
GROUP BY purchase_date
