-- Each transaction's latest delivery and its distinct changes, cleaned and judged.
WITH unjudged AS (
    (
        FROM raw_transactions
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC) = 1
    )
    UNION ALL BY NAME
    SELECT DISTINCT * FROM transaction_changes
),
uncleaned AS ${judged}
SELECT
    *,
    row_number() OVER (
        PARTITION BY txn_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) AS age
FROM ${cleaned}
