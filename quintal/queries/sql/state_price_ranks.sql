SELECT
    commodity, state,
    round(avg(modal_price) + 1e-10, 2) AS avg_modal_price,
    count(*) AS market_entries,
    CAST(dense_rank() OVER (PARTITION BY commodity ORDER BY round(avg(modal_price), 8) DESC)
        AS INTEGER) AS state_price_rank
FROM price_records
GROUP BY commodity, state
