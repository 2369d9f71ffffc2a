SELECT
    txn_id, timestamp, sending_address, receiving_address, amount, transaction_type,
    location_region, ip_prefix, risk_score, channel, session_seconds, memo, arrived_at,
    data_transacao, hora_transacao
FROM ${cleaned_transactions}
