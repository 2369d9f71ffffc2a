SELECT
    location_region,
    floor(epoch / 3600)::BIGINT * 3600 AS hour_start,
    count(*) FILTER (NOT late) AS sale_count,
    coalesce(sum(amount) FILTER (NOT late), 0) AS sale_amount,
    count(*) FILTER (late) AS late_count
FROM (
    SELECT *, epoch_us(date_trunc('second', arrived_at)) // 1000000 - epoch > 86400 AS late
    FROM ${cleaned_transactions}
    WHERE transaction_type = 'sale' AND epoch IS NOT NULL
)
GROUP BY ALL
