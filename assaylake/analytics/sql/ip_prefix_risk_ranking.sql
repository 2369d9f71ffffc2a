WITH prefixes AS (
    SELECT
        ip_prefix,
        count(*) AS row_count,
        count(*) FILTER (raw_ip_prefix <> ip_prefix) AS repaired_rows,
        count(DISTINCT receiving_address) AS address_count,
        ${exact_mean_risk} AS mean_risk
    FROM ${cleaned_transactions}
    GROUP BY ip_prefix
)
SELECT
    ip_prefix,
    row_number() OVER (ORDER BY mean_risk DESC NULLS LAST, ip_prefix NULLS LAST)::INT AS rank_no,
    row_count, repaired_rows, address_count, mean_risk
FROM prefixes
