SELECT
    commodity, season,
    round(avg(modal_price) + 1e-10, 2) AS avg_modal_price,
    round(avg(price_range) + 1e-10, 2) AS avg_price_range,
    count(*) AS market_entries
FROM ${enriched_records}
GROUP BY ALL
