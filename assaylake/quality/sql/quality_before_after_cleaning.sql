WITH silver AS ${cleaned_transactions},
pairs (column_name, raw_text, silver_text, valid) AS (
    SELECT 'amount', raw_amount, amount::VARCHAR, '[0-9]+(\.[0-9]+)?\n?' FROM silver
    UNION ALL
    SELECT 'risk_score', raw_risk_score, risk_score::VARCHAR, '[0-9]+(\.[0-9]+)?\n?' FROM silver
    UNION ALL
    SELECT 'ip_prefix', raw_ip_prefix, ip_prefix, '[0-9]+(\.[0-9]+)?\n?' FROM silver
    UNION ALL
    SELECT
        'location_region', location_region, location_region,
        'Europe|South America|Asia|Africa|North America'
    FROM silver
)
SELECT
    column_name,
    count(valid) FILTER (raw_text IS NULL) AS raw_nulls,
    count(valid) FILTER (NOT regexp_full_match(raw_text, valid)) AS raw_invalid,
    count(valid) FILTER (silver_text IS NULL) AS silver_nulls,
    count(valid) FILTER (NOT regexp_full_match(silver_text, valid)) AS silver_invalid
FROM (SELECT unnest(['amount', 'risk_score', 'ip_prefix', 'location_region']) AS column_name)
LEFT JOIN pairs USING (column_name)
GROUP BY ALL
