WITH delays AS (
    SELECT sent_at::DATE AS sent_date, (epoch_us(sent_at) - epoch_us(event_at)) / 1e6 AS delay
    FROM ${topic_messages}
)
SELECT
    sent_date,
    count(*) AS messages,
    count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 86400) AS over_one_day,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY sent_date
