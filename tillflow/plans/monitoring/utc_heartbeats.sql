-- The heartbeats with their times as UTC wall time.
SELECT stream_id, batch_id, beat_at AT TIME ZONE 'UTC' AS beat_at FROM stream_heartbeats
