WITH placed AS (
    SELECT
        arrival_date,
        amount,
        CASE
            WHEN row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC) > 1 THEN 'dropped'
            WHEN reasons <> '' THEN 'quarantined'
            ELSE 'silver'
        END AS place
    FROM ${cleaned_transactions}
)
SELECT
    arrival_date,
    count(*) AS raw_rows,
    count(*) FILTER (place = 'dropped') AS dropped_rows,
    count(*) FILTER (place = 'quarantined') AS quarantined_rows,
    count(*) FILTER (place = 'silver') AS silver_rows,
    coalesce(sum(amount), 0) AS raw_amount,
    coalesce(sum(amount) FILTER (place = 'dropped'), 0) AS dropped_amount,
    coalesce(sum(amount) FILTER (place = 'quarantined'), 0) AS quarantined_amount,
    coalesce(sum(amount) FILTER (place = 'silver'), 0) AS silver_amount
FROM placed
GROUP BY ALL
