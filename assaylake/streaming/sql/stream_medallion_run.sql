SELECT *, (SELECT count(*) FROM ${csv_raw_ingest}) AS silver_rows
FROM ${medallion_batch_run}
