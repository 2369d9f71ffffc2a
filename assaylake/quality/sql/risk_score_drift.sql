WITH scores AS (
    SELECT
        location_region,
        date_trunc('week', data_transacao)::DATE AS week_start,
        least(floor(risk_score), 90)::INT // 10 AS bin
    FROM ${cleaned_transactions}
    WHERE epoch IS NOT NULL AND NOT region_null AND NOT region_invalid
        AND raw_risk_score IS NOT NULL AND NOT risk_format AND risk_score IS NOT NULL
),
bins AS (
    SELECT
        location_region, week_start, slot,
        count(*) AS score_count,
        count(*) FILTER (bin = slot) AS in_bin
    FROM (SELECT *, unnest(range(10)) AS slot FROM scores)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (in_bin + 1) / (score_count + 10) AS p,
        (sum(in_bin) OVER past + 1) / (sum(score_count) OVER past + 10) AS q
    FROM bins
    WINDOW past AS (
        PARTITION BY location_region, slot ORDER BY week_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT location_region, week_start, score_count, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
