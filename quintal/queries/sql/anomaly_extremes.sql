SELECT
    anomaly_type, price_record_id, commodity, state, market, arrival_date, modal_price,
    price_z_score
FROM ${anomaly_report}
QUALIFY row_number() OVER (
    PARTITION BY anomaly_type ORDER BY abs(price_z_score) DESC, price_record_id
) = 1
