WITH rules AS (FROM ${usable_rules} WHERE suite_name = 'baseline'),
findings AS (
    SELECT
        file_id, rule_no, inferred_type,
        count(*) FILTER (is_data AND ${value_breaks_rule}) AS broken
    FROM ${line_cells}
    JOIN ${csv_inferred_schema} USING (file_id, column_no, column_name)
    JOIN rules USING (column_name)
    WHERE first_of_name
    GROUP BY ALL
)
SELECT
    file_id,
    rule_no,
    expectation_type,
    column_name,
    CASE WHEN kind NOT IN ('exists', 'has_type') THEN broken END AS unexpected_count,
    CASE WHEN kind = 'has_type' THEN inferred_type END AS observed_type,
    CASE
        WHEN inferred_type IS NULL THEN false
        WHEN kind = 'has_type' THEN list_contains(type_list, inferred_type)
        ELSE broken = 0
    END AS success
FROM (
    SELECT DISTINCT file_id, 'baseline' AS suite_name FROM ${split_lines}
)
JOIN rules USING (suite_name)
LEFT JOIN findings USING (file_id, rule_no)
