SELECT
    coalesce(state, '(all)') AS state,
    coalesce(commodity, '(all)') AS commodity,
    count(*) AS entries,
    avg(modal_price) AS avg_modal_price,
    count(*) FILTER (anomaly_flag = 1) AS anomalies,
    avg(anomaly_flag) AS anomaly_rate
FROM ${enriched_records}
GROUP BY CUBE (state, commodity)
HAVING count(*) > 0
