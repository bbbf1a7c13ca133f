SELECT
    state,
    avg(modal_price) FILTER (commodity = 'Onion') AS onion_avg,
    max(state_price_rank) FILTER (commodity = 'Onion') AS onion_rank,
    avg(modal_price) FILTER (commodity = 'Potato') AS potato_avg,
    max(state_price_rank) FILTER (commodity = 'Potato') AS potato_rank,
    avg(modal_price) FILTER (commodity = 'Rice') AS rice_avg,
    max(state_price_rank) FILTER (commodity = 'Rice') AS rice_rank,
    avg(modal_price) FILTER (commodity = 'Tomato') AS tomato_avg,
    max(state_price_rank) FILTER (commodity = 'Tomato') AS tomato_rank,
    avg(modal_price) FILTER (commodity = 'Wheat') AS wheat_avg,
    max(state_price_rank) FILTER (commodity = 'Wheat') AS wheat_rank
FROM price_records
JOIN ${state_price_ranks} USING (commodity, state)
GROUP BY ALL
