WITH years AS (
    SELECT commodity, year, avg(modal_price) AS price,
        lag(avg(modal_price)) OVER (PARTITION BY commodity ORDER BY year) AS previous
    FROM ${enriched_records}
    GROUP BY commodity, year
)
SELECT
    commodity, year,
    round(price + 1e-10, 2) AS avg_modal_price,
    round(previous + 1e-10, 2) AS previous_year_avg_price,
    round(100 * (price - previous) / previous, 2) AS yoy_price_change_pct
FROM years
