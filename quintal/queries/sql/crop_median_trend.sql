SELECT
    commodity, arrival_date, count(*) AS entries, median(modal_price) AS daily_median,
    avg(median(modal_price)) OVER (
        PARTITION BY commodity ORDER BY arrival_date RANGE INTERVAL 29 DAYS PRECEDING
    ) AS rolling_30d_median_avg
FROM price_records
GROUP BY commodity, arrival_date
