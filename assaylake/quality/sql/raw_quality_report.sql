SELECT * EXCLUDE (suite_name) FROM ${raw_rule_results} WHERE suite_name = 'baseline'
