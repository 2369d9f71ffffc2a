WITH silver AS (SELECT *, arrived_at AS tie_breaker FROM ${cleaned_transactions})
SELECT rank_no, label AS receiving_address, value_text AS amount, data_transacao, hora_transacao
FROM ${gold_tables}
WHERE gold_table = 'top_sales'
