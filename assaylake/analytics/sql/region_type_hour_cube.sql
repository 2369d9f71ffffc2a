SELECT
    grouping(location_region, transaction_type, hour_of_day)::INT AS total_level,
    location_region,
    transaction_type,
    hour_of_day,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount_sum,
    ${exact_mean_risk} AS mean_risk
FROM (SELECT *, hora_transacao[:2]::INT AS hour_of_day FROM ${cleaned_transactions})
GROUP BY CUBE (location_region, transaction_type, hour_of_day)
HAVING count(*) > 0
