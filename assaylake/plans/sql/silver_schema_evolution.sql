SELECT
    column_name,
    count(DISTINCT file_id) AS file_count,
    count(value) AS non_null_rows,
    (SELECT count(*) FROM ${split_lines} WHERE is_data) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values
FROM ${line_cells}
WHERE first_of_name
    AND column_name NOT IN ('txn_id', 'timestamp', 'amount', 'risk_score', 'ip_prefix')
GROUP BY column_name
