SELECT
    price_record_id, price_consistency_flag,
    year, month_number, month, year_month, quarter, season, price_range
FROM ${enriched_records}
