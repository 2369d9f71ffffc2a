-- The rows of `uncleaned`, which the enclosing statement defines, as Silver holds them.
-- `epoch` is the usable timestamp, and the raw_ columns keep the text from before.
SELECT
    * REPLACE (
        CASE
            WHEN amount IS NULL OR lower(amount) = 'none' THEN 0
            WHEN regexp_full_match(
                amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
            ) THEN try_cast(amount AS DECIMAL(38, 4))
        END AS amount,
        CASE
            WHEN risk_score IS NULL OR lower(risk_score) = 'none' THEN 0
            WHEN regexp_full_match(
                risk_score, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
            ) THEN try_cast(risk_score AS DECIMAL(38, 4))
        END AS risk_score,
        replace(ip_prefix, ',', '.') AS ip_prefix
    ),
    make_timestamp(epoch * 1000000)::DATE AS data_transacao,
    strftime(make_timestamp(epoch * 1000000), '%H:%M:%S') AS hora_transacao
FROM (
    SELECT
        *,
        amount AS raw_amount,
        risk_score AS raw_risk_score,
        ip_prefix AS raw_ip_prefix,
        CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN timestamp END AS epoch
    FROM uncleaned
)
