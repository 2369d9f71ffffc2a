SELECT
    column_name,
    CASE column_type
        WHEN 'BIGINT' THEN 'LongType'
        WHEN 'INTEGER' THEN 'IntegerType'
        WHEN 'VARCHAR' THEN 'StringType'
        WHEN 'TIMESTAMP' THEN 'TimestampNTZType'
    END AS type_name
FROM (DESCRIBE raw_transactions)
