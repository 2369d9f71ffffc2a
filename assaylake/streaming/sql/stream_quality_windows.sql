SELECT
    date_trunc('hour', arrived_at) - to_hours(hours_back) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (reasons <> '') AS bad_rows,
    count(*) FILTER (address_null) AS address_null,
    count(*) FILTER (region_invalid) AS region_invalid,
    count(*) FILTER (region_null) AS region_null,
    count(*) FILTER (risk_format) AS risk_format
FROM (SELECT *, unnest(range(6)) AS hours_back FROM ${cleaned_transactions})
GROUP BY window_start
