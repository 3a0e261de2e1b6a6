-- The rows of a relation `texts`, with A-Z lower-cased in `lowered`.
SELECT
    *,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lowered
FROM texts
