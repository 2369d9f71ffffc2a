SELECT
    suite_name,
    usable,
    CASE WHEN usable THEN count(rule_no) END::INT AS rule_count,
    CASE WHEN usable THEN count(*) FILTER (results.success) END::INT AS passed_rules,
    rule_count - passed_rules AS failed_rules,
    100 * passed_rules / nullif(rule_count, 0) AS success_percent,
    coalesce(failed_rules = 0, false) AS success
FROM (SELECT suite_name, suite_name IN ${usable_suites} AS usable FROM quality_suites)
LEFT JOIN ${raw_rule_results} AS results USING (suite_name)
GROUP BY suite_name, usable
