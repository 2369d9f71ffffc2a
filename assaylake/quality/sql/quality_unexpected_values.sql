SELECT
    suite_name,
    rule_no,
    row_number() OVER (
        PARTITION BY suite_name, rule_no ORDER BY occurrences DESC, value
    )::INT AS rank_no,
    column_name,
    value AS value_text,
    occurrences AS row_count
FROM ${usable_rules}
JOIN ${raw_value_counts} USING (column_name)
WHERE value IS NOT NULL AND ${value_breaks_rule}
QUALIFY rank_no <= 20
