-- The nudge makes a mean that is exactly a half round up despite floating-point error.
SELECT state, district, market, round(avg(modal_price) + 1e-10, 2) AS avg_modal_price,
    count(*) AS market_entries
FROM price_records
GROUP BY ALL
