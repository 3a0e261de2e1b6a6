WITH latest AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-04-13 23:55:00') - epoch_us(beat_at)) / 1e6 AS age_seconds
    FROM ${utc_heartbeats}
    WHERE age_seconds >= 0
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY beat_at DESC, batch_id DESC) = 1
)
SELECT
    stream_id,
    beat_at AS last_beat_at,
    batch_id AS last_batch_id,
    age_seconds,
    coalesce(age_seconds < 300, false) AS healthy
FROM (SELECT DISTINCT stream_id FROM stream_heartbeats) LEFT JOIN latest USING (stream_id)
