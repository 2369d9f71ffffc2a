WITH layers (layer, row_count) AS (
    SELECT 'silver', count(*) FROM raw_transactions
    UNION ALL SELECT 'risk_by_region', count(*) FROM ${gold_risk_by_region}
    UNION ALL SELECT 'top_sales', count(*) FROM ${gold_top_three_latest_sales}
    UNION ALL SELECT 'quarantine', NULL
)
SELECT
    layer,
    CASE sign(row_count) WHEN 1 THEN 'ready' WHEN 0 THEN 'empty' ELSE 'missing' END AS status,
    row_count
FROM layers
