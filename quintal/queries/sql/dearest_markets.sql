SELECT * FROM ${market_averages}
ORDER BY avg_modal_price DESC, market_entries DESC, market, state, district
LIMIT 10
