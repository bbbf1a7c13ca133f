SELECT
    price_record_id, arrival_date, state, district, market, commodity, variety,
    min_price, max_price, modal_price,
    round(rolling_30d_avg + 1e-10, 2) AS rolling_30d_avg,
    round(price_deviation_pct + 1e-10, 2) AS price_deviation_pct,
    round(price_z_score, 4) AS price_z_score
FROM ${enriched_records}
WHERE anomaly_flag = 1
