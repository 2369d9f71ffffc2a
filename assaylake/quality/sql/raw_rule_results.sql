-- Every rule of every usable suite, judged on the raw table.
WITH rules AS ${usable_rules},
counts AS (
    SELECT
        suite_name,
        rule_no,
        coalesce(sum(occurrences), 0)::BIGINT AS element_count,
        coalesce(sum(occurrences) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
        coalesce(sum(occurrences) FILTER ${value_breaks_rule}, 0)::BIGINT AS unexpected_count
    FROM rules
    JOIN ${raw_column_types} USING (column_name)
    LEFT JOIN ${raw_value_counts} USING (column_name)
    WHERE kind IN ('not_null', 'in_set', 'matches')
    GROUP BY ALL
)
SELECT
    suite_name, rule_no, expectation_type, column_name,
    element_count, missing_count, unexpected_count,
    100 * unexpected_count / nullif(element_count, 0) AS unexpected_percent_total,
    CASE
        WHEN kind <> 'not_null'
            THEN 100 * unexpected_count / nullif(element_count - missing_count, 0)
    END AS unexpected_percent_nonmissing,
    CASE WHEN kind = 'has_type' THEN type_name END AS observed_type,
    CASE
        WHEN type_name IS NULL THEN false
        WHEN kind = 'exists' THEN true
        WHEN kind = 'has_type' THEN list_contains(type_list, type_name)
        ELSE unexpected_count = 0
    END AS success
FROM rules
LEFT JOIN ${raw_column_types} USING (column_name)
LEFT JOIN counts USING (suite_name, rule_no)
