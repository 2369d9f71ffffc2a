SELECT
    location_region,
    count(*) AS row_count,
    sum(amount) AS amount_sum,
    sum(amount::DOUBLE * risk_score::DOUBLE) / amount_sum AS weighted_risk,
    avg(risk_score::DOUBLE) AS plain_risk
FROM ${cleaned_transactions}
WHERE amount > 0 AND risk_score IS NOT NULL
GROUP BY location_region
