SELECT
    txn_id,
    count(*) AS row_count,
    count(DISTINCT arrived_at) AS delivery_count,
    version_count,
    CASE
        WHEN version_count > 1 THEN 'conflict'
        WHEN delivery_count > 1 THEN 'resent'
        ELSE 'copy'
    END AS kind,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM raw_transactions
JOIN (
    SELECT txn_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM raw_transactions)
    GROUP BY txn_id
) USING (txn_id)
GROUP BY txn_id, version_count
HAVING count(*) > 1
