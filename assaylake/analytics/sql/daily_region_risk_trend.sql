WITH dated AS (FROM ${cleaned_transactions} WHERE epoch IS NOT NULL),
weeks AS (
    SELECT
        location_region AS region,
        data_transacao + days_later::INT AS last_day,
        ${exact_mean_risk} AS mean_risk_7d
    FROM (SELECT *, unnest(range(7)) AS days_later FROM dated)
    GROUP BY ALL
)
SELECT
    location_region,
    data_transacao,
    count(*) AS row_count,
    coalesce(sum(amount) FILTER (transaction_type = 'sale'), 0) AS sale_amount,
    ${exact_mean_risk} AS mean_risk,
    mean_risk_7d
FROM dated
JOIN weeks ON region IS NOT DISTINCT FROM location_region AND last_day = data_transacao
GROUP BY ALL
