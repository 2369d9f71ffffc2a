WITH amounts AS (
    SELECT
        txn_id,
        transaction_type,
        amount,
        row_number() OVER (PARTITION BY transaction_type ORDER BY amount) AS place,
        count(*) OVER (PARTITION BY transaction_type) AS n
    FROM ${cleaned_transactions}
    WHERE amount IS NOT NULL
),
quartiles AS (
    SELECT
        txn_id,
        transaction_type,
        amount,
        max(amount) FILTER (place = (n + 3) // 4) OVER (PARTITION BY transaction_type) AS q1,
        max(amount) FILTER (place = (3 * n + 3) // 4) OVER (PARTITION BY transaction_type) AS q3
    FROM amounts
)
SELECT
    *,
    CASE
        WHEN amount < q1 - 3 * (q3 - q1) THEN 'low'
        WHEN amount > q3 + 3 * (q3 - q1) THEN 'high'
    END AS side
FROM quartiles
WHERE side IS NOT NULL
