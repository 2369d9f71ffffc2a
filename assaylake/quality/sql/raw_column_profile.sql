SELECT
    column_name,
    coalesce(sum(occurrences), 0)::BIGINT AS row_count,
    coalesce(sum(occurrences) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(occurrences) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY occurrences DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(occurrences) FILTER (value IS NOT NULL) AS top_count
FROM ${raw_column_types}
LEFT JOIN ${raw_value_counts} USING (column_name)
WHERE type_name = 'StringType'
GROUP BY ALL
