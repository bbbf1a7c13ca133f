SELECT
    dimension,
    CAST(row_number() OVER (PARTITION BY dimension ORDER BY sum(anomaly_flag) DESC, label)
        AS INTEGER) AS list_position,
    label,
    count(*) FILTER (anomaly_flag = 1) AS anomalies,
    count(*) AS entries,
    100 * avg(anomaly_flag) AS anomaly_rate_pct
FROM (SELECT commodity, state, month, anomaly_flag FROM ${enriched_records})
    UNPIVOT (label FOR dimension IN (commodity, state, month))
GROUP BY dimension, label
HAVING anomalies > 0
QUALIFY list_position <= 5
