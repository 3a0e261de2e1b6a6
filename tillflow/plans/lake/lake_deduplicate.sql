SELECT * EXCLUDE (event_at, purchase_date, amount)
FROM ${lake_rows}
QUALIFY purchase_id = 'Unknown' OR row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY event_at DESC, total_amount DESC, "timestamp" DESC, user_id DESC, product DESC,
        category DESC, price DESC, quantity DESC, country DESC, payment_method DESC,
        device_type DESC, year DESC, month DESC, month_string DESC, day DESC, hour DESC,
        day_of_week DESC
) = 1
