-- What each partition of a lake holds, however its files are arranged.
SELECT year, month, day, hour, count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM ${lake_rows}
GROUP BY ALL
