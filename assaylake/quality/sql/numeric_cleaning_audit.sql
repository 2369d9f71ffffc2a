WITH silver AS ${cleaned_transactions},
numbers (column_name, raw_text, cleaned) AS (
    SELECT 'amount', raw_amount, amount FROM silver
    UNION ALL SELECT 'risk_score', raw_risk_score, risk_score FROM silver
)
SELECT
    column_name,
    CASE
        WHEN raw_text IS NULL THEN 'null_filled'
        WHEN lower(raw_text) = 'none' THEN 'none_filled'
        WHEN NOT regexp_full_match(raw_text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN 'unparsable'
        WHEN cleaned IS NULL THEN 'overflow'
        -- A number is kept exactly if its significant digits are the same before and after.
        WHEN trim(replace(regexp_extract(raw_text, '[0-9.]+'), '.', ''), '0')
            = trim(replace(abs(cleaned)::VARCHAR, '.', ''), '0') THEN 'kept'
        ELSE 'rounded'
    END AS outcome,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM raw_transactions) AS row_percent
FROM numbers
GROUP BY column_name, outcome
