SELECT
    suite_name,
    rule_no,
    expectation_type,
    column_name,
    coalesce(regex, array_to_string(value_set, '|'), array_to_string(type_list, '|')) AS argument,
    status
FROM ${suite_entries}
