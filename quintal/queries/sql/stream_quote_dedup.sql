SELECT
    state, district, market, commodity, variety, grade, arrival_date,
    min_price, max_price, modal_price,
    CAST(min(delivered.landed_at) AS DATE) AS first_landed_date
FROM ${judged_rows}
WHERE reject_reason IS NULL
GROUP BY ALL
