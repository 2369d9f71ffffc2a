WITH RECURSIVE links AS (
    SELECT DISTINCT
        unnest([sending_address, receiving_address]) AS one,
        unnest([receiving_address, sending_address]) AS other
    FROM raw_transactions
    WHERE transaction_type IN ('scam', 'phishing')
        AND sending_address IS NOT NULL AND receiving_address IS NOT NULL
),
rings (address, ring_id) USING KEY (address) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT links.other, min(lowered.ring_id)
    FROM rings AS lowered
    JOIN links ON links.one = lowered.address
    JOIN recurring.rings AS known ON known.address = links.other
    WHERE lowered.ring_id < known.ring_id
    GROUP BY links.other
)
SELECT address, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size
FROM rings
