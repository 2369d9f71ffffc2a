WITH everything AS ${cleaned_transactions},
silver AS (SELECT *, arrived_at AS tie_breaker FROM everything WHERE reasons = '')
SELECT
    *,
    (SELECT count(*) FROM silver) AS silver_rows,
    (SELECT count(*) FROM everything WHERE reasons <> '') AS quarantined_rows
FROM ${gold_tables}
