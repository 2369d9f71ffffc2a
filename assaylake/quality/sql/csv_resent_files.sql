WITH files AS (
    SELECT file_id, count(*) - 1 AS data_lines, list(line ORDER BY is_data, line) AS content
    FROM ${split_lines}
    GROUP BY file_id
)
SELECT
    file_id,
    data_lines,
    min(file_id) OVER (PARTITION BY content) AS original_file_id,
    original_file_id <> file_id AS is_resent
FROM files
