WITH cells AS (
    SELECT column_name, value
    FROM ${line_cells} ANTI JOIN ${csv_malformed_lines} USING (file_id, line_no)
    WHERE first_of_name AND column_name NOT IN ('amount', 'risk_score', 'ip_prefix')
),
types AS (
    SELECT
        column_name,
        CASE count(value)
            WHEN 0 THEN 'StringType'
            WHEN count(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS INT)) THEN 'IntegerType'
            WHEN count(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'LongType'
            WHEN count(*) FILTER (regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'DoubleType'
            ELSE 'StringType'
        END AS stored_type
    FROM cells
    GROUP BY column_name
),
typed AS (
    SELECT *, CASE WHEN stored_type <> 'StringType' THEN value::DOUBLE END AS number
    FROM cells JOIN types USING (column_name)
)
SELECT
    column_name,
    stored_type,
    count(value) AS non_null_rows,
    CASE stored_type
        WHEN 'StringType' THEN count(DISTINCT value)
        WHEN 'DoubleType' THEN count(DISTINCT number)
        ELSE count(DISTINCT try_cast(value AS BIGINT))
    END AS distinct_values,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value
FROM typed
GROUP BY column_name, stored_type
