SELECT
    receiving_address,
    count(*) AS row_count,
    count(DISTINCT sending_address) AS payer_count,
    count(*) FILTER (transaction_type = 'sale') AS sale_count,
    coalesce(sum(amount) FILTER (transaction_type = 'sale'), 0) AS sale_amount,
    max(amount) FILTER (transaction_type = 'sale') AS max_sale,
    ${exact_mean_risk} AS mean_risk,
    min(data_transacao) AS first_date,
    max(data_transacao) AS last_date,
    first(location_region ORDER BY region_rows DESC, location_region) AS main_region
FROM (
    SELECT
        *,
        count(location_region) OVER (PARTITION BY receiving_address, location_region) AS region_rows
    FROM ${cleaned_transactions}
)
GROUP BY ALL
