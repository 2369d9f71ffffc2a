-- The rows of `unjudged`, which the enclosing statement defines, with the row rules they break.
SELECT
    *,
    arrived_at::DATE AS arrival_date,
    receiving_address IS NULL AS address_null,
    coalesce(
        location_region NOT IN ('Europe', 'South America', 'Asia', 'Africa', 'North America'), false
    ) AS region_invalid,
    location_region IS NULL AS region_null,
    coalesce(NOT regexp_matches(risk_score, '^[0-9]+(\.[0-9]+)?\n?$'), false) AS risk_format,
    concat_ws(
        ',',
        CASE WHEN address_null THEN 'address_null' END,
        CASE WHEN region_invalid THEN 'region_invalid' END,
        CASE WHEN region_null THEN 'region_null' END,
        CASE WHEN risk_format THEN 'risk_format' END
    ) AS reasons
FROM unjudged
