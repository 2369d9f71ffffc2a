WITH silver AS (
    SELECT *, coalesce(lower(raw_risk_score) = 'none', true) AS filled FROM ${cleaned_transactions}
),
reported AS (
    SELECT location_region AS region, ${exact_mean_risk} AS mean_reported
    FROM silver
    WHERE NOT filled
    GROUP BY ALL
),
regions AS (
    SELECT
        location_region,
        count(*) FILTER (filled) AS filled_rows,
        count(*) FILTER (risk_score IS NULL) AS unparsable_rows,
        count(risk_score) FILTER (NOT filled) AS reported_rows,
        ${exact_mean_risk} AS mean_with_fill
    FROM silver
    GROUP BY ALL
)
SELECT
    regions.*,
    mean_reported,
    row_number() OVER (
        ORDER BY mean_with_fill DESC NULLS LAST, location_region NULLS LAST
    )::INT AS rank_with_fill,
    row_number() OVER (
        ORDER BY mean_reported DESC NULLS LAST, location_region NULLS LAST
    )::INT AS rank_reported
FROM regions
LEFT JOIN reported ON region IS NOT DISTINCT FROM location_region
