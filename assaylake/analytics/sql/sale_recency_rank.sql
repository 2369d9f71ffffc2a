SELECT
    receiving_address,
    recency_no,
    txn_id,
    amount,
    lead(amount) OVER newest_first AS previous_amount,
    epoch - lead(epoch) OVER newest_first AS gap_seconds
FROM ${ranked_sales}
WINDOW newest_first AS (PARTITION BY receiving_address ORDER BY recency_no)
