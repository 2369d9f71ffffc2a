SELECT
    row_number() OVER (
        ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
    )::INT AS rank_no,
    receiving_address, txn_id, amount, data_transacao, hora_transacao
FROM ${latest_sale_per_address}
QUALIFY rank_no <= 3
