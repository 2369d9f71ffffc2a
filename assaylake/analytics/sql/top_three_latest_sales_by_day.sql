WITH sales AS ${ranked_sales},
latest AS (
    SELECT as_of_date, receiving_address, txn_id, amount, data_transacao
    FROM sales
    JOIN (SELECT DISTINCT data_transacao AS as_of_date FROM sales) ON data_transacao <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, receiving_address ORDER BY recency_no) = 1
)
SELECT
    as_of_date,
    row_number() OVER (
        PARTITION BY as_of_date ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
    )::INT AS rank_no,
    receiving_address, txn_id, amount, data_transacao
FROM latest
QUALIFY rank_no <= 3
