SELECT
    slicer_id, market, count(*) AS market_entries,
    CAST(dense_rank() OVER (PARTITION BY slicer_id ORDER BY count(*) DESC) AS INTEGER)
        AS market_entry_rank
FROM ${sliced_records}
GROUP BY slicer_id, market
QUALIFY market_entry_rank <= 5
