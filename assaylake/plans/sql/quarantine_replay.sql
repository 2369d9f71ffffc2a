WITH versions AS ${transaction_versions}
SELECT
    txn_id,
    CASE
        WHEN correction.reasons IS NULL THEN 'waiting'
        WHEN correction.reasons = '' THEN 'released'
        ELSE 'still_invalid'
    END AS status,
    correction.change_id,
    held.reasons AS old_reasons,
    correction.reasons AS new_reasons
FROM (FROM versions WHERE change_id IS NULL AND reasons <> '') AS held
LEFT JOIN (FROM versions WHERE change_id IS NOT NULL AND age = 1) AS correction USING (txn_id)
