SELECT
    stage,
    location_region,
    count(*) AS txn_count,
    count(risk_score) AS score_count,
    ${exact_mean_risk} AS mean_risk
FROM ${monthly_stages}
GROUP BY ALL
