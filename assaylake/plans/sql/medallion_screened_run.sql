WITH resent AS (FROM ${csv_resent_files} WHERE is_resent),
malformed AS (FROM ${csv_malformed_lines} ANTI JOIN resent USING (file_id)),
uncleaned AS (
    FROM ${csv_raw_ingest}
    ANTI JOIN resent USING (file_id)
    ANTI JOIN malformed USING (file_id, line_no)
),
silver AS (SELECT *, [file_id, line_no] AS tie_breaker FROM ${cleaned})
SELECT
    *,
    (SELECT count(*) FROM silver) AS silver_rows,
    (SELECT count(*) FROM resent) AS resent_files,
    (SELECT count(*) FROM malformed) AS malformed_lines
FROM ${gold_tables}
