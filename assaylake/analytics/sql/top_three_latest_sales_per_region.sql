SELECT
    location_region,
    row_number() OVER (
        PARTITION BY location_region ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
    )::INT AS rank_no,
    receiving_address, amount, data_transacao, hora_transacao
FROM ${latest_sale_per_address}
QUALIFY rank_no <= 3
