SELECT
    commodity, year, month_number, month, year_month,
    round(avg(min_price) + 1e-10, 2) AS avg_min_price,
    round(avg(max_price) + 1e-10, 2) AS avg_max_price,
    round(avg(modal_price) + 1e-10, 2) AS avg_modal_price,
    round(min(modal_price) + 1e-10, 2) AS lowest_modal_price,
    round(max(modal_price) + 1e-10, 2) AS highest_modal_price,
    count(*) AS market_entries
FROM ${enriched_records}
GROUP BY ALL
