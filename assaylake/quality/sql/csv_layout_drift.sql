WITH files AS (
    SELECT
        file_id,
        list_filter(
            names, lambda name, place: name IS NOT NULL AND list_position(names, name) = place
        ) AS found,
        [
            'txn_id', 'timestamp', 'sending_address', 'receiving_address', 'amount',
            'transaction_type', 'location_region', 'ip_prefix', 'risk_score', 'channel',
            'session_seconds'
        ] AS expected,
        count(*) - 1 AS data_lines
    FROM ${split_lines}
    GROUP BY file_id, names
)
SELECT
    file_id,
    array_to_string(list_sort(list_filter(expected, lambda name: name NOT IN found)), ',')
        AS missing_columns,
    array_to_string(list_sort(list_filter(found, lambda name: name NOT IN expected)), ',')
        AS extra_columns,
    list_filter(found, lambda name: name IN expected)
        <> list_filter(expected, lambda name: name IN found) AS reordered,
    list_has_all(
        found, ['location_region', 'risk_score', 'transaction_type', 'receiving_address', 'amount']
    ) AS has_required,
    data_lines
FROM files
