WITH RECURSIVE reached (address, hops, nearest_origin) USING KEY (address) AS (
    SELECT DISTINCT receiving_address, 0, receiving_address
    FROM raw_transactions
    WHERE transaction_type IN ('scam', 'phishing') AND receiving_address IS NOT NULL
    UNION ALL
    SELECT receiving_address, min(hops) + 1, min(nearest_origin)
    FROM reached
    JOIN raw_transactions ON sending_address = address AND transaction_type = 'transfer'
    WHERE receiving_address NOT IN (SELECT address FROM recurring.reached)
    GROUP BY receiving_address
)
FROM reached
