SELECT
    CAST(row_number() OVER (ORDER BY price_z_score DESC, price_record_id) AS INTEGER)
        AS severity_position,
    price_record_id, arrival_date, strftime(arrival_date, '%d %b %Y') AS date_label,
    commodity, state, market, modal_price, price_z_score
FROM ${anomaly_report}
QUALIFY severity_position <= 6
