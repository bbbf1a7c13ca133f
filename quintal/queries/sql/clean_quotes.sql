SELECT DISTINCT
    state, district, market, commodity, variety, grade, arrival_date,
    min_price, max_price, modal_price
FROM ${judged_rows}
WHERE reject_reason IS NULL
