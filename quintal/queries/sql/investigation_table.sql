SELECT
    price_record_id, arrival_date, state, district, market, commodity, variety, modal_price,
    rolling_30d_avg, price_z_score, anomaly_flag, price_volatility_flag,
    CASE
        WHEN anomaly_flag = 1 THEN 'red'
        WHEN price_volatility_flag = 1 THEN 'amber'
        ELSE 'neutral'
    END AS review_class
FROM ${enriched_records}
