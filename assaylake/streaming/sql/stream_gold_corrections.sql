WITH silver AS (SELECT *, arrived_at AS tie_breaker FROM ${transaction_versions} WHERE age = 1)
FROM ${gold_tables}
