SELECT
    location_region,
    count(*) AS row_count,
    count(risk_score) AS score_count,
    ${exact_mean_risk} AS mean_risk,
    replace(mean_risk::DECIMAL(38, 4)::VARCHAR, '.', ',') AS media_risk_score
FROM ${cleaned_transactions}
GROUP BY location_region
