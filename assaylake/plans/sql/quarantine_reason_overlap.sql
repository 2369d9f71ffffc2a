SELECT
    reasons,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM raw_transactions) AS row_percent,
    count(DISTINCT txn_id) AS txn_count,
    coalesce(sum(amount), 0) AS amount_sum
FROM ${cleaned_transactions}
GROUP BY reasons
