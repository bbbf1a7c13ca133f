SELECT
    coalesce(commodity, '(all)') AS commodity,
    coalesce(state, '(all)') AS state,
    coalesce(season, '(all)') AS season,
    coalesce(CAST(year AS VARCHAR), '(all)') AS year_label,
    count(*) AS market_entries,
    avg(modal_price) AS avg_modal_price,
    max(max_price) AS max_price_recorded,
    min(min_price) AS min_price_recorded
FROM ${enriched_records}
GROUP BY CUBE (commodity, state, season, year)
HAVING count(*) > 0
