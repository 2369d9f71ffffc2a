WITH uncleaned AS ${csv_raw_ingest},
silver AS (SELECT *, [file_id, line_no] AS tie_breaker FROM ${cleaned})
FROM ${gold_tables}
