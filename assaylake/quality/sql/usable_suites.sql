SELECT suite_name FROM quality_suites
EXCEPT
SELECT suite_name FROM ${suite_entries} WHERE status <> 'ok'
