SELECT
    data_transacao,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount_sum,
    min(hora_transacao) AS first_time,
    max(hora_transacao) AS last_time
FROM ${cleaned_transactions}
GROUP BY ALL
