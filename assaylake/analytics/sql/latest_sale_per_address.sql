SELECT receiving_address, txn_id, amount, location_region, data_transacao, hora_transacao
FROM ${ranked_sales}
WHERE recency_no = 1
