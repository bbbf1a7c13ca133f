WITH unknown_quotes AS (
    SELECT * FROM ${clean_quotes}
    EXCEPT
    SELECT
        state, district, market, commodity, coalesce(variety, 'Unknown'),
        coalesce(grade, 'Unknown'), arrival_date, min_price, max_price, modal_price
    FROM price_records
)
SELECT * EXCLUDE (loaded_at), false AS inserted FROM price_records
UNION ALL
SELECT
    (SELECT coalesce(max(price_record_id), 0) FROM price_records) + row_number() OVER (
        ORDER BY arrival_date, commodity, state, district, market, variety, grade,
            min_price, max_price, modal_price
    ),
    *,
    true
FROM unknown_quotes
