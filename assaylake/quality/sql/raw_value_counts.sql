-- How often each column of the raw table holds each value, as text.
SELECT column_name, value, count(*) AS occurrences
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
