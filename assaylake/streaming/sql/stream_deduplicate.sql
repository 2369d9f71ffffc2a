SELECT
    txn_id, timestamp, sending_address, receiving_address, amount, transaction_type,
    location_region, risk_score
FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM raw_transactions)
