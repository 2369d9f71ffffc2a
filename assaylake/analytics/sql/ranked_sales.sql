-- Every sale, numbered within its address from the newest.
SELECT
    *,
    row_number() OVER (
        PARTITION BY receiving_address ORDER BY epoch DESC NULLS LAST, txn_id DESC, arrived_at DESC
    ) AS recency_no
FROM ${cleaned_transactions}
WHERE transaction_type = 'sale'
