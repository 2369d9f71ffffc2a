-- One row per line and header position. Values are null on the header line itself.
SELECT
    file_id,
    line_no,
    is_data,
    column_no::INT AS column_no,
    names[column_no] AS column_name,
    column_no = list_position(names, names[column_no]) AS first_of_name,
    CASE WHEN is_data THEN fields[column_no] END AS value
FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM ${split_lines})
