WITH versions AS (
    SELECT *, (receiving_address, transaction_type, location_region, amount, risk_score) AS tracked
    FROM ${transaction_versions}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY txn_id ORDER BY age DESC)
)
SELECT
    txn_id,
    row_number() OVER oldest_first::INT AS version_no,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER oldest_first AS valid_to,
    receiving_address, transaction_type, location_region, amount, risk_score
FROM versions
WINDOW oldest_first AS (PARTITION BY txn_id ORDER BY age DESC)
