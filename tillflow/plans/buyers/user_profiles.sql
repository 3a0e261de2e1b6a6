SELECT
    user_id,
    count(DISTINCT purchase_id) AS orders_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    min(event_at) AS first_at,
    max(event_at) AS last_at,
    coalesce(
        first(category ORDER BY category_rows DESC, category) FILTER (category <> 'Unknown'),
        'Unknown'
    ) AS top_category,
    coalesce(
        first(country ORDER BY event_at DESC, country)
            FILTER (country <> 'Unknown' AND event_at IS NOT NULL),
        'Unknown'
    ) AS last_country
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, category) AS category_rows FROM ${lake_rows})
WHERE user_id <> 'Unknown'
GROUP BY user_id
