-- The current version of every transaction before any change and after each month of changes.
WITH stages AS (
    SELECT 'base' AS stage, '' AS known_until
    UNION SELECT strftime(arrived_at, '%Y-%m') AS month, month FROM transaction_changes
)
SELECT *
FROM ${transaction_versions}
JOIN stages ON change_id IS NULL OR strftime(arrived_at, '%Y-%m') <= known_until
QUALIFY row_number() OVER (PARTITION BY stage, txn_id ORDER BY age) = 1
