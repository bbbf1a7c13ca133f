SELECT * FROM ${market_averages}
ORDER BY avg_modal_price, market_entries DESC, market, state, district
LIMIT 10
