-- The backlog is the most by which the messages since any run exceed what those runs can take.
WITH runs AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, sent_at AT TIME ZONE 'UTC') AS begins_at,
        count(*) AS sent
    FROM purchase_topic
    GROUP BY begins_at
),
calendar AS (
    SELECT
        unnest(generate_series(
            min(begins_at)::DATE,
            max(begins_at)::DATE + (sum(sent) // (200 * 288) + 1)::INT,
            INTERVAL 1 DAY
        ))::DATE AS sent_date
    FROM runs
),
days AS (
    SELECT
        sent_date,
        coalesce(sum(sent), 0)::BIGINT AS messages,
        coalesce(max(sent), 0) AS busiest_run,
        count(*) FILTER (sent > 200) AS overfull_runs
    FROM calendar LEFT JOIN runs ON begins_at::DATE = sent_date
    GROUP BY sent_date
),
stretches AS (
    SELECT
        sent_date,
        sum(sent) OVER (PARTITION BY sent_date ORDER BY begins_at DESC)
            - 200 * (date_diff('minute', begins_at, (sent_date + 1)::TIMESTAMP) // 5) AS excess
    FROM days JOIN runs ON begins_at::DATE <= sent_date
),
backlogs AS (
    SELECT days.*, greatest(max(excess), 0)::BIGINT AS backlog
    FROM days JOIN stretches USING (sent_date)
    GROUP BY ALL
)
SELECT *
FROM backlogs
QUALIFY sent_date <= (SELECT max(begins_at) FROM runs) OR lag(backlog) OVER (ORDER BY sent_date) > 0
