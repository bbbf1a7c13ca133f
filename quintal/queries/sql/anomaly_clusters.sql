WITH typed AS MATERIALIZED (
    SELECT *, anomaly_flag = 1 AND (price_z_score > 0) = (anomaly_type = 'High Price Spike') AS hit
    FROM ${enriched_records}, (SELECT unnest(['High Price Spike', 'Low Price Drop']) AS anomaly_type)
), numbered AS (
    SELECT *, count(DISTINCT if(day_hit, NULL, arrival_date)) OVER (
        PARTITION BY commodity, state, district, anomaly_type ORDER BY arrival_date
    ) AS quiet_days_before
    FROM (
        SELECT *, bool_or(hit) OVER (
            PARTITION BY commodity, state, district, anomaly_type, arrival_date
        ) AS day_hit
        FROM typed
    )
)
SELECT
    commodity, state, district, anomaly_type,
    min(arrival_date) AS first_date,
    max(arrival_date) AS last_date,
    CAST(count(DISTINCT arrival_date) AS INTEGER) AS flagged_days,
    count(*) FILTER (hit) AS anomalies,
    count(DISTINCT market) FILTER (hit) AS markets,
    count(*) AS entries,
    first(price_record_id ORDER BY abs(price_z_score) DESC, price_record_id) FILTER (hit)
        AS peak_record_id,
    first(price_z_score ORDER BY abs(price_z_score) DESC) FILTER (hit) AS peak_z_score
FROM numbered
WHERE day_hit
GROUP BY commodity, state, district, anomaly_type, quiet_days_before
