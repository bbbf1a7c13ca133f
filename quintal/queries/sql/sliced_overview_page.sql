SELECT
    slicer_id, commodity, panel, label,
    count(*) AS market_entries,
    avg(modal_price) AS avg_modal_price,
    stddev_pop(modal_price) / avg(modal_price) AS volatility_index,
    count(*) FILTER (anomaly_flag = 1) AS anomaly_count
FROM (
    SELECT *,
        unnest(['monthly', 'season', 'crop']) AS panel, unnest([year_month, season, '(all)']) AS label
    FROM ${sliced_records}
)
GROUP BY ALL
