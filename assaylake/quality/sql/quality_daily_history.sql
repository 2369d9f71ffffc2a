WITH days AS (
    SELECT
        arrival_date,
        rule_name,
        count(*) AS row_count,
        count(*) FILTER (broken) AS unexpected_count
    FROM ${cleaned_transactions}
    UNPIVOT (broken FOR rule_name IN (address_null, region_invalid, region_null, risk_format))
    GROUP BY ALL
)
SELECT
    today.*,
    100 * today.unexpected_count / today.row_count AS unexpected_percent,
    100 * sum(earlier.unexpected_count) / sum(earlier.row_count) AS previous_percent,
    coalesce(
        today.unexpected_count * sum(earlier.row_count)
            > 3 * sum(earlier.unexpected_count) * today.row_count,
        false
    ) AS is_alert
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.rule_name = today.rule_name
    AND today.arrival_date - earlier.arrival_date BETWEEN 1 AND 7
GROUP BY today.arrival_date, today.rule_name, today.row_count, today.unexpected_count
