SELECT
    txn_id,
    receiving_address,
    replace(amount::VARCHAR, '.', ',') AS amount,
    replace(risk_score::VARCHAR, '.', ',') AS risk_score,
    data_transacao,
    hora_transacao
FROM ${cleaned_transactions}
WHERE transaction_type = 'sale'
