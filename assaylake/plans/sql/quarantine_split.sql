WITH unjudged AS (FROM raw_transactions)
SELECT txn_id, arrived_at, receiving_address, amount, location_region, risk_score, reasons
FROM ${judged}
WHERE reasons <> ''
