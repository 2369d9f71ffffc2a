FROM ${suite_entries} WHERE suite_name IN ${usable_suites}
