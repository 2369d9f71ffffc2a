WITH observed AS (
    SELECT [
        count(*)::DOUBLE,
        avg(risk_score),
        stddev_samp(risk_score),
        max(risk_score)::DOUBLE,
        min(amount)::DOUBLE,
        median(amount::DOUBLE),
        sum(amount)::DOUBLE,
        count(DISTINCT location_region)::DOUBLE,
        count(DISTINCT txn_id) / nullif(count(txn_id), 0)
    ] AS figures
    FROM ${silver_transactions}
),
rules(rule_no, column_name, low, high) AS (
    VALUES
        (1, NULL, 1000, NULL),
        (2, 'risk_score', 20, 40),
        (3, 'risk_score', 5, 20),
        (4, 'risk_score', NULL, 100),
        (5, 'amount', 0, NULL),
        (6, 'amount', 50, 500),
        (7, 'amount', 0, NULL),
        (8, 'location_region', 5, 5),
        (9, 'txn_id', 0.99, 1)
)
SELECT
    rule_no,
    column_name,
    figures[rule_no] AS observed_value,
    coalesce(
        observed_value BETWEEN coalesce(low, observed_value) AND coalesce(high, observed_value),
        false
    ) AS success
FROM rules, observed
