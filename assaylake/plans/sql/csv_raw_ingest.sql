WITH texts AS (
    SELECT
        file_id,
        line_no,
        fields[list_position(names, 'txn_id')] AS txn_id,
        fields[list_position(names, 'timestamp')] AS timestamp,
        fields[list_position(names, 'sending_address')] AS sending_address,
        fields[list_position(names, 'receiving_address')] AS receiving_address,
        fields[list_position(names, 'amount')] AS amount,
        fields[list_position(names, 'transaction_type')] AS transaction_type,
        fields[list_position(names, 'location_region')] AS location_region,
        fields[list_position(names, 'ip_prefix')] AS ip_prefix,
        fields[list_position(names, 'risk_score')] AS risk_score
    FROM ${split_lines}
    WHERE is_data
)
SELECT * REPLACE (
    try_cast(regexp_extract(txn_id, '^[+-]?[0-9]+$') AS BIGINT) AS txn_id,
    try_cast(regexp_extract(timestamp, '^[+-]?[0-9]+$') AS BIGINT) AS timestamp
)
FROM texts
