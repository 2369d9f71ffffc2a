WITH silver AS (SELECT *, arrived_at AS tie_breaker FROM ${cleaned_transactions})
SELECT rank_no, label AS location_region, value_text AS media_risk_score
FROM ${gold_tables}
WHERE gold_table = 'risk_by_region'
