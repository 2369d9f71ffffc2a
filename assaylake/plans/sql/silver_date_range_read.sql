SELECT txn_id, receiving_address, location_region, amount, data_transacao, hora_transacao
FROM ${cleaned_transactions}
WHERE transaction_type = 'sale' AND data_transacao BETWEEN '2023-11-20' AND '2023-11-26'
