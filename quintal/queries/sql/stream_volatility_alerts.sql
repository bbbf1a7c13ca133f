WITH known_days AS (
    SELECT quote.price_record_id, avg(known.modal_price) AS daily_avg
    FROM price_records AS quote
    JOIN price_records AS known USING (commodity, state, district, market)
    WHERE known.loaded_at <= quote.loaded_at
        AND known.arrival_date BETWEEN quote.arrival_date - 29 AND quote.arrival_date
    GROUP BY quote.price_record_id, known.arrival_date
)
SELECT
    price_record_id, commodity, state, district, market, arrival_date, modal_price, known_30d_avg,
    100 * abs(modal_price - known_30d_avg) / known_30d_avg AS price_deviation_pct
FROM price_records
JOIN (SELECT price_record_id, avg(daily_avg) AS known_30d_avg FROM known_days GROUP BY ALL)
    USING (price_record_id)
WHERE price_deviation_pct > 30 + 1e-9
