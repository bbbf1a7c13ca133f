SELECT
    commodity, state,
    count(*) AS entries,
    min(modal_price) AS lowest,
    quantile_cont(modal_price, 0.25) AS lower_quartile,
    median(modal_price) AS median_price,
    quantile_cont(modal_price, 0.75) AS upper_quartile,
    max(modal_price) AS highest
FROM price_records
GROUP BY ALL
