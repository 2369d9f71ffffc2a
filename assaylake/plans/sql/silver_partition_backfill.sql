SELECT
    data_transacao,
    count(*) FILTER (change_id IS NULL) AS rows_before,
    count(*) FILTER (age = 1) AS rows_after,
    coalesce(sum(amount) FILTER (age = 1), 0) AS amount_after,
    bool_or(txn_id IN (SELECT txn_id FROM transaction_changes)) AS rewritten
FROM ${transaction_versions}
WHERE change_id IS NULL OR age = 1
GROUP BY data_transacao
