WITH beats AS ${utc_heartbeats},
ticks AS (
    SELECT
        stream_id,
        min(beat_at) AS first_beat,
        unnest(generate_series(
            min(beat_at)::DATE::TIMESTAMP, (SELECT max(beat_at) FROM beats), INTERVAL 5 MINUTE
        )) AS check_at
    FROM beats
    GROUP BY stream_id
),
outcomes AS (
    SELECT ticks.stream_id, check_at, check_at - beat_at < INTERVAL 300 SECOND AS passed
    FROM ticks ASOF JOIN beats ON ticks.stream_id = beats.stream_id AND check_at >= beat_at
)
SELECT
    stream_id,
    check_at::DATE AS check_date,
    count(*) AS checks,
    count(*) FILTER (NOT passed) AS failed_checks,
    min(check_at) FILTER (NOT passed) AS first_failed_at,
    avg(passed::INT) AS availability
FROM outcomes
GROUP BY ALL
