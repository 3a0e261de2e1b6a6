SELECT
    stream_id,
    lag(beat_at) OVER by_time AS silent_from,
    beat_at AS silent_until,
    (epoch_us(beat_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
    lag(batch_id) OVER by_time AS batch_before,
    batch_id AS batch_after,
    ['reset', 'replayed', 'resumed'][sign(batch_id - batch_before) + 2] AS comeback
FROM ${utc_heartbeats}
WINDOW by_time AS (PARTITION BY stream_id ORDER BY beat_at, batch_id)
QUALIFY silent_seconds >= 300
