WITH uncleaned AS ${csv_raw_ingest},
contents AS (
    SELECT file_id, count(*) AS row_count, sum(amount) AS amount FROM ${cleaned} GROUP BY ALL
),
failures AS (
    SELECT file_id, count(*) AS rule_count
    FROM ${csv_file_quality_report}
    WHERE NOT success
    GROUP BY ALL
)
SELECT
    file_id,
    coalesce(row_count, 0) AS data_lines,
    CASE WHEN usable THEN coalesce(rule_count, 0) END::INT AS failed_rules,
    coalesce(failed_rules = 0, false) AS published,
    CASE WHEN published THEN data_lines ELSE 0 END AS silver_rows,
    CASE WHEN published THEN coalesce(amount, 0) ELSE 0 END AS silver_amount
FROM (
    SELECT DISTINCT file_id, 'baseline' IN ${usable_suites} AS usable FROM ${split_lines}
)
LEFT JOIN contents USING (file_id)
LEFT JOIN failures USING (file_id)
