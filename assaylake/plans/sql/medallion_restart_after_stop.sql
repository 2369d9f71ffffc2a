WITH silver AS (SELECT *, arrived_at AS tie_breaker FROM ${cleaned_transactions})
SELECT *, (SELECT count(*) FROM silver) AS silver_rows
FROM ${gold_tables}
