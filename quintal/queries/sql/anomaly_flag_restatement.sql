WITH published AS (
    WITH quotes AS (
        SELECT * FROM price_records QUALIFY loaded_at <= max(loaded_at) OVER () - INTERVAL 30 DAYS
    )
    SELECT price_record_id, price_z_score AS old_z_score, anomaly_flag AS old_flag
    FROM ${derived_columns}
)
SELECT
    price_record_id, commodity, arrival_date, modal_price, old_z_score,
    price_z_score AS new_z_score,
    if(anomaly_flag = 1, 'raised', 'cleared') AS change_type
FROM ${enriched_records}
JOIN published USING (price_record_id)
WHERE anomaly_flag <> old_flag
