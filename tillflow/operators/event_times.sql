-- A relation `stamped` with the instant in its `timestamp` text, as UTC wall time.
SELECT
    *,
    CASE
        WHEN regexp_full_match(
            "timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        )
        THEN try_cast("timestamp" AS TIMESTAMPTZ)
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast("timestamp" AS TIMESTAMP) AT TIME ZONE 'Europe/Madrid'
    END AT TIME ZONE 'UTC' AS event_at
FROM stamped
