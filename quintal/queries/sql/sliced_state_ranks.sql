SELECT
    slicer_id, state, count(*) AS market_entries, avg(modal_price) AS avg_modal_price,
    CAST(dense_rank() OVER (PARTITION BY slicer_id ORDER BY round(avg(modal_price), 8) DESC)
        AS INTEGER) AS state_rank
FROM ${sliced_records}
GROUP BY slicer_id, state
