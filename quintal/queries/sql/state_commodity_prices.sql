SELECT state, commodity, round(avg(modal_price) + 1e-10, 2) AS avg_modal_price,
    count(*) AS market_entries
FROM price_records
GROUP BY ALL
