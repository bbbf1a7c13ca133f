WITH leaders AS (SELECT * FROM ${anomaly_concentration} WHERE list_position = 1)
SELECT
    count(*) AS records_analysed,
    count(*) FILTER (anomaly_flag = 1) AS records_flagged,
    100 * avg(anomaly_flag) AS anomaly_rate_pct,
    count(*) FILTER (price_z_score > 2) AS high_spikes,
    count(*) FILTER (price_z_score < -2) AS low_drops,
    (SELECT label FROM leaders WHERE dimension = 'commodity') AS top_commodity,
    (SELECT anomalies FROM leaders WHERE dimension = 'commodity') AS top_commodity_flags,
    (SELECT label FROM leaders WHERE dimension = 'state') AS top_state,
    (SELECT anomalies FROM leaders WHERE dimension = 'state') AS top_state_flags,
    (SELECT label FROM leaders WHERE dimension = 'month') AS top_month,
    (SELECT anomalies FROM leaders WHERE dimension = 'month') AS top_month_flags
FROM ${enriched_records}
