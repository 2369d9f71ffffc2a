SELECT
    count(*) AS rows_written,
    count(*) FILTER (address_null) AS address_null,
    count(*) FILTER (region_invalid) AS region_invalid,
    count(*) FILTER (region_null) AS region_null,
    count(*) FILTER (risk_format) AS risk_format,
    count(*) FILTER (raw_amount IS NULL OR lower(raw_amount) = 'none') AS amount_zero_filled,
    count(*) FILTER (amount IS NULL) AS amount_unparsable,
    coalesce(sum(amount), 0) AS amount_sum
FROM ${cleaned_transactions}
