SELECT
    txn_id,
    timestamp,
    local_time::DATE AS data_transacao,
    strftime(local_time, '%H:%M:%S') AS hora_transacao,
    (epoch_us(local_time) // 1000000 - epoch)::INT AS utc_offset_seconds
FROM (
    SELECT *, timezone('America/New_York', make_timestamptz(epoch * 1000000)) AS local_time
    FROM ${cleaned_transactions}
)
