-- Both Gold tables over `silver`, which the enclosing statement defines with a `tie_breaker`.
WITH means AS (
    SELECT location_region AS label, ${exact_mean_risk} AS value FROM silver GROUP BY ALL
),
latest AS (
    SELECT receiving_address AS label, amount AS value, data_transacao, hora_transacao
    FROM silver
    WHERE transaction_type = 'sale'
    QUALIFY row_number() OVER (
        PARTITION BY receiving_address
        ORDER BY epoch DESC NULLS LAST, txn_id DESC NULLS LAST, tie_breaker DESC
    ) = 1
)
SELECT
    'risk_by_region' AS gold_table,
    row_number() OVER (ORDER BY value DESC NULLS LAST, label NULLS LAST)::INT AS rank_no,
    label,
    replace(value::DECIMAL(38, 4)::VARCHAR, '.', ',') AS value_text,
    NULL::DATE AS data_transacao,
    NULL::VARCHAR AS hora_transacao
FROM means
UNION ALL
SELECT
    'top_sales',
    row_number() OVER (ORDER BY value DESC NULLS LAST, label NULLS LAST)::INT AS rank_no,
    label,
    replace(value::VARCHAR, '.', ','),
    data_transacao,
    hora_transacao
FROM latest
QUALIFY rank_no <= 3
