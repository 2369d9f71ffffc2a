WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY txn_id) AS same_id,
        count(*) OVER (PARTITION BY txn_id, arrived_at) AS same_delivery
    FROM raw_transactions
),
-- Per row and rule: true if broken, false if kept, null if not checked.
judged AS (
    SELECT [
        receiving_address IS NULL,
        location_region IN ('0', ''),
        NOT regexp_matches(risk_score, '^[0-9]+(\.[0-9]+)?\n?$'),
        timestamp NOT BETWEEN 1000000000 AND 2000000000,
        session_seconds < 5,
        length(memo) NOT BETWEEN 3 AND 40,
        same_id > 1,
        same_delivery > 1
    ] AS broken
    FROM counted
),
rules(rule_no, percent) AS (
    VALUES (1, 99), (2, 99), (3, 95), (4, 100), (5, 95), (6, 90), (7, 95), (8, 95)
)
SELECT
    rule_no,
    percent / 100 AS mostly,
    count(broken[rule_no]) AS checked_count,
    count(*) FILTER (broken[rule_no]) AS unexpected_count,
    100 * unexpected_count / nullif(checked_count, 0) AS unexpected_percent,
    100 * (checked_count - unexpected_count) >= percent * checked_count AS success,
    CASE rule_no WHEN 4 THEN 'owner' ELSE '' END AS ignored_arguments
FROM rules LEFT JOIN judged ON true
GROUP BY rule_no, percent
