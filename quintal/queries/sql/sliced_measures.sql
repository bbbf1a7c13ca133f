SELECT
    slicer_id,
    count(price_record_id) AS market_entries,
    avg(modal_price) AS avg_modal_price,
    max(max_price) AS max_price_recorded,
    min(min_price) AS min_price_recorded,
    stddev_pop(modal_price) / avg(modal_price) AS volatility_index,
    count(*) FILTER (anomaly_flag = 1) AS anomaly_count,
    avg(anomaly_flag) AS anomaly_rate
FROM report_slicers
LEFT JOIN ${sliced_records} USING (slicer_id)
GROUP BY ALL
