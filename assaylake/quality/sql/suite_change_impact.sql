WITH cells AS (
    FROM (
        SELECT DISTINCT (txn_id, arrived_at) AS delivery, COLUMNS(*)::VARCHAR FROM raw_transactions
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery))))
),
rejections AS (
    SELECT
        delivery,
        bool_or(suite_name = 'baseline') AS by_baseline,
        bool_or(suite_name = 'proposed') AS by_proposed
    FROM cells
    JOIN ${usable_rules} USING (column_name)
    WHERE suite_name IN ('baseline', 'proposed') AND ${value_breaks_rule}
    GROUP BY delivery
)
SELECT
    location_region,
    count(*) FILTER (delivery IS NULL) AS still_accepted,
    count(*) FILTER (NOT by_baseline AND by_proposed) AS newly_rejected,
    count(*) FILTER (by_baseline AND NOT by_proposed) AS newly_accepted,
    count(*) FILTER (by_baseline AND by_proposed) AS still_rejected
FROM raw_transactions
LEFT JOIN rejections ON delivery = (txn_id, arrived_at)
WHERE 'baseline' IN ${usable_suites} AND 'proposed' IN ${usable_suites}
GROUP BY location_region
