WITH lines AS (
    SELECT file_id, is_data, min(file_id) OVER (PARTITION BY is_data, line) AS source
    FROM ${split_lines}
),
sources AS (
    SELECT
        file_id,
        source,
        count(*) FILTER (is_data) AS all_lines,
        count(*) FILTER (is_data AND source < file_id) AS known
    FROM lines
    GROUP BY ALL
)
SELECT
    file_id,
    sum(all_lines)::BIGINT AS data_lines,
    sum(known)::BIGINT AS known_lines,
    first(source ORDER BY known DESC, source) FILTER (known > 0) AS source_file_id,
    max(known) AS source_lines
FROM sources
GROUP BY file_id
