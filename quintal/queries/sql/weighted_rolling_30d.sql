SELECT
    commodity, calendar_date,
    avg(modal_price) FILTER (arrival_date = calendar_date) AS avg_modal_price,
    count(*) AS window_entries,
    avg(modal_price) AS rolling_avg_price
FROM ${calendar_days}
JOIN price_records ON arrival_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY ALL
