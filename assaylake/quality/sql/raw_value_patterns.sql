SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    sum(occurrences)::BIGINT AS row_count,
    min(value) AS example
FROM ${raw_value_counts}
WHERE column_name IN ('amount', 'risk_score', 'ip_prefix')
GROUP BY ALL
