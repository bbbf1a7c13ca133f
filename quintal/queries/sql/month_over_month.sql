WITH quotes AS (
    SELECT *, date_trunc('month', arrival_date) AS month, max(arrival_date) OVER () AS last_date
    FROM price_records
), earlier AS (
    SELECT commodity, month + INTERVAL 1 MONTH AS month, avg(modal_price) AS previous_price
    FROM quotes
    WHERE quotes.month + INTERVAL 1 MONTH <> date_trunc('month', last_date)
        OR last_date = last_day(last_date)
        OR day(arrival_date) <= day(last_date)
    GROUP BY ALL
)
SELECT
    commodity, strftime(month, '%Y-%m') AS year_month,
    avg(modal_price) AS avg_modal_price, previous_price,
    (avg_modal_price - previous_price) / previous_price AS mom_change
FROM quotes
LEFT JOIN earlier USING (commodity, month)
GROUP BY commodity, month, previous_price
