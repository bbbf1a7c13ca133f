SELECT
    calendar_date,
    CAST(year(calendar_date) AS INTEGER) AS year,
    CAST(month(calendar_date) AS INTEGER) AS month_number,
    monthname(calendar_date) AS month,
    strftime(calendar_date, '%Y-%m') AS year_month,
    CAST(strftime(calendar_date, '%Y%m') AS INTEGER) AS year_month_sort,
    'Q' || quarter(calendar_date) AS quarter,
    CASE
        WHEN month_number BETWEEN 7 AND 10 THEN 'Kharif'
        WHEN month_number BETWEEN 4 AND 6 THEN 'Zaid'
        ELSE 'Rabi'
    END AS season,
    count(price_record_id) AS market_entries,
    avg(modal_price) AS avg_modal_price,
    max(max_price) AS max_price_recorded,
    min(min_price) AS min_price_recorded
FROM ${calendar_days}
LEFT JOIN price_records ON arrival_date = calendar_date
GROUP BY calendar_date
