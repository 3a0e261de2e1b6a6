-- This holds as long as no partition's sending times fall back by the allowed lateness.
WITH booked AS (
    SELECT
        *,
        sent_at >= date_trunc('hour', event_at) + INTERVAL 3 HOUR AS late,
        event_at > sent_at + INTERVAL 10 MINUTE AS early,
        late OR early AS dropped,
        if(dropped, sent_at, event_at) AS booked_at
    FROM ${topic_messages}
    WHERE event_at IS NOT NULL
),
partitions AS (
    SELECT list_sort(max_by(sent_at, msg_offset, 5)) AS times FROM booked GROUP BY msg_partition
)
SELECT
    date_trunc('hour', booked_at) AS window_start,
    count(*) FILTER (NOT dropped) AS messages,
    coalesce(sum(amount) FILTER (NOT dropped), 0)::DOUBLE AS revenue,
    count(*) FILTER (late) AS dropped_late,
    count(*) FILTER (early) AS dropped_early,
    coalesce(sum(amount) FILTER (dropped), 0)::DOUBLE AS dropped_revenue,
    window_start + INTERVAL 3 HOUR <= (SELECT min(times[(len(times) + 1) // 2]) FROM partitions)
        AS closed
FROM booked
GROUP BY window_start
