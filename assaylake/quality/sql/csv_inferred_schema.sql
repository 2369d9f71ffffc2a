SELECT
    file_id,
    column_no,
    column_name,
    count(value) AS non_null,
    CASE non_null
        WHEN 0 THEN 'StringType'
        WHEN count(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS INT)) THEN 'IntegerType'
        WHEN count(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'LongType'
        WHEN count(*) FILTER (regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'DoubleType'
        ELSE 'StringType'
    END AS inferred_type
FROM ${line_cells}
GROUP BY file_id, column_no, column_name
