SELECT
    txn_id, arrived_at, receiving_address, amount, transaction_type, location_region, ip_prefix,
    risk_score, data_transacao, hora_transacao
FROM ${cleaned_transactions}
