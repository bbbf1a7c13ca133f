SELECT
    commodity, state, district, market, arrival_date,
    count(*) AS entries,
    avg(modal_price) AS daily_avg,
    CAST(count(*) OVER last_30_days AS INTEGER) AS window_days,
    avg(avg(modal_price)) OVER last_30_days AS rolling_30d_avg
FROM price_records
GROUP BY commodity, state, district, market, arrival_date
WINDOW last_30_days AS (
    PARTITION BY commodity, state, district, market
    ORDER BY arrival_date RANGE INTERVAL 29 DAYS PRECEDING
)
