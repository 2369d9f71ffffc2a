-- The lines that are not blank, with their field values and the names in their file's header.
WITH split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
            )
        ) AS fields
    FROM csv_lines
    WHERE trim(line, ' ') <> ''
)
SELECT
    *,
    first(fields) OVER in_file AS names,
    row_number() OVER in_file > 1 AS is_data
FROM split
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
