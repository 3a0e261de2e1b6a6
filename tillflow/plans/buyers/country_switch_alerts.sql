WITH sightings AS (
    SELECT DISTINCT user_id, event_at, purchase_id, upper(trim(country, ' ')) AS country
    FROM ${lake_rows}
    WHERE event_at IS NOT NULL AND user_id <> 'Unknown' AND country <> 'Unknown'
)
SELECT *, lag(event_at) OVER by_time AS previous_at, lag(country) OVER by_time AS previous_country
FROM sightings
WHERE country <> ''
WINDOW by_time AS (PARTITION BY user_id ORDER BY event_at, purchase_id, country)
QUALIFY previous_country <> country AND event_at - previous_at <= INTERVAL 600 SECOND
