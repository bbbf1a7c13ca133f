SELECT price_record_id, commodity, modal_price, price_z_score, anomaly_flag
FROM ${enriched_records}
