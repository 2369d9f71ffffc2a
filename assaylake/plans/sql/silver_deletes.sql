WITH merged AS (FROM ${transaction_versions} WHERE age = 1),
silver AS (
    SELECT *, arrived_at AS tie_breaker
    FROM merged
    WHERE NOT EXISTS (
        FROM transaction_deletes AS notice
        WHERE notice.txn_id = merged.txn_id
            AND (merged.changed_at IS NULL OR merged.changed_at <= notice.deleted_at)
    )
)
SELECT
    *,
    (SELECT count(*) FROM merged) - (SELECT count(*) FROM silver) AS withdrawn_rows,
    (SELECT count(*) FROM silver) AS silver_rows,
    (SELECT coalesce(sum(amount), 0) FROM silver) AS silver_amount
FROM ${gold_tables}
