SELECT
    txn_id, change_id, receiving_address, amount, transaction_type, location_region, ip_prefix,
    risk_score, data_transacao, hora_transacao,
    CASE
        WHEN change_id IS NULL THEN 'kept'
        WHEN txn_id IN (SELECT txn_id FROM raw_transactions) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM ${transaction_versions}
WHERE age = 1
