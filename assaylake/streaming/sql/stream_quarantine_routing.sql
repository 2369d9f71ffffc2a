SELECT
    CASE WHEN reasons = '' THEN 'silver' ELSE 'quarantine' END AS sink,
    arrival_date,
    reasons,
    count(*) AS row_count
FROM ${cleaned_transactions}
GROUP BY ALL
