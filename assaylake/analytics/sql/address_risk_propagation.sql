WITH RECURSIVE silver AS ${cleaned_transactions},
payments AS (
    SELECT DISTINCT sending_address AS payer, receiving_address AS address
    FROM silver
    WHERE sending_address <> receiving_address
),
addresses AS (
    SELECT
        address,
        (SELECT count(*) FROM payments WHERE payments.address = seen.address) AS payer_count,
        coalesce(
            (SELECT avg(risk_score::DOUBLE) FROM silver WHERE receiving_address = address),
            (SELECT avg(risk_score::DOUBLE) FROM silver),
            0
        ) AS own_risk
    FROM (
        SELECT DISTINCT unnest([sending_address, receiving_address]) AS address FROM silver
    ) AS seen
    WHERE address IS NOT NULL
),
spread AS (
    SELECT 0 AS step, address, own_risk AS network_risk FROM addresses
    UNION ALL
    SELECT
        earlier.step + 1,
        earlier.address,
        coalesce((own_risk + avg(paying.network_risk)) / 2, own_risk)
    FROM spread AS earlier
    JOIN addresses USING (address)
    LEFT JOIN payments USING (address)
    LEFT JOIN spread AS paying ON paying.address = payments.payer
    WHERE earlier.step < 10
    GROUP BY earlier.step, earlier.address, own_risk
)
SELECT address, payer_count, own_risk, network_risk
FROM addresses
JOIN spread USING (address)
WHERE step = 10
