SELECT
    file_id,
    line_no,
    len(names)::INT AS expected_fields,
    len(fields)::INT AS found_fields,
    CASE WHEN found_fields < expected_fields THEN 'too_few' ELSE 'too_many' END AS problem,
    line
FROM ${split_lines}
WHERE found_fields <> expected_fields
