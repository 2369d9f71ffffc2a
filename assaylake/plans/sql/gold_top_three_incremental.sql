WITH latest AS (
    FROM ${monthly_stages}
    WHERE transaction_type = 'sale'
    QUALIFY row_number() OVER (
        PARTITION BY stage, receiving_address ORDER BY epoch DESC NULLS LAST, txn_id DESC
    ) = 1
)
SELECT
    stage,
    row_number() OVER (
        PARTITION BY stage ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
    )::INT AS rank_no,
    receiving_address, txn_id, amount, data_transacao, hora_transacao
FROM latest
QUALIFY rank_no <= 3
