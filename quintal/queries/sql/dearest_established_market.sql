SELECT
    state, market, avg(modal_price) AS avg_modal_price, count(*) AS observations,
    (SELECT avg(modal_price) FROM price_records) AS overall_avg_price
FROM price_records
GROUP BY state, market
HAVING observations >= 30
ORDER BY avg_modal_price DESC, state, market
LIMIT 1
