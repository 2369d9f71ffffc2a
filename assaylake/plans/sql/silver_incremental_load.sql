SELECT
    strftime(arrived_at, '%Y-%m') AS load_month,
    data_transacao,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount_sum
FROM ${cleaned_transactions}
GROUP BY ALL
