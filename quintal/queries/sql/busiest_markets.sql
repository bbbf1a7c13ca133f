SELECT
    commodity,
    CAST(row_number() OVER (PARTITION BY commodity ORDER BY count(*) DESC, market) AS INTEGER)
        AS list_position,
    market, count(*) AS market_entries, avg(modal_price) AS avg_modal_price
FROM price_records
GROUP BY commodity, market
QUALIFY list_position <= 10
