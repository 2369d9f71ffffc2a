WITH cells AS (
    FROM (
        SELECT strftime(arrived_at, '%Y-%m') AS run_name, COLUMNS(*)::VARCHAR FROM raw_transactions
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_name))))
),
counts AS (
    SELECT
        run_name,
        suite_name,
        rule_no,
        count(*) FILTER ${value_breaks_rule} AS broken,
        100 * broken / count(*) AS share
    FROM cells
    JOIN ${usable_rules} USING (column_name)
    WHERE suite_name = 'baseline' AND kind IN ('not_null', 'in_set', 'matches')
    GROUP BY run_name, suite_name, rule_no
),
results AS (
    SELECT
        run_name, rule_no, expectation_type, column_name,
        broken AS unexpected_count,
        share AS unexpected_percent_total,
        coalesce(broken = 0, success) AS success
    FROM (SELECT DISTINCT run_name, 'baseline' AS suite_name FROM cells)
    JOIN ${raw_rule_results} USING (suite_name)
    LEFT JOIN counts USING (run_name, suite_name, rule_no)
)
SELECT
    *,
    unexpected_percent_total - lag(unexpected_percent_total) OVER runs AS percent_change,
    NOT success AND coalesce(lag(success) OVER runs, false) AS newly_failed
FROM results
WINDOW runs AS (PARTITION BY rule_no ORDER BY run_name)
