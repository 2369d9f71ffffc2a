WITH days AS (
    SELECT
        arrival_date,
        count(*) AS row_count,
        count(*) FILTER (delay IS NULL) AS no_time_rows,
        count(*) FILTER (delay < 0) AS future_rows,
        count(*) FILTER (delay > 86400) AS late_rows,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays,
        count(DISTINCT data_transacao) AS dates_touched
    FROM (
        SELECT *, epoch_us(date_trunc('second', arrived_at)) // 1000000 - epoch AS delay
        FROM ${cleaned_transactions}
    )
    GROUP BY ALL
)
SELECT
    arrival_date, row_count, no_time_rows, future_rows, late_rows,
    delays[(len(delays) + 1) // 2] AS median_delay,
    delays[(99 * len(delays) + 99) // 100] AS p99_delay,
    delays[-1] AS max_delay,
    dates_touched
FROM days
