SELECT
    commodity, state, strftime(arrival_date, '%Y-%m') AS year_month,
    count(*) AS market_entries,
    avg(modal_price) AS avg_modal_price,
    min(modal_price) AS lowest_modal_price,
    max(modal_price) AS highest_modal_price,
    count(*) FILTER (CAST(loaded_at AS DATE) - arrival_date > 1) AS late_entries
FROM price_records
GROUP BY ALL
