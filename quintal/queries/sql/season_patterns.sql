SELECT
    commodity,
    CAST(count(*) AS INTEGER) AS seasons_observed,
    first(season ORDER BY price DESC, season) AS high_season,
    max(price) AS high_price,
    CASE WHEN count(*) > 1 THEN first(season ORDER BY price, season) END AS low_season,
    CASE WHEN count(*) > 1 THEN min(price) END AS low_price,
    100 * (high_price / low_price - 1) AS gap_pct
FROM (SELECT commodity, season, avg(modal_price) AS price FROM ${enriched_records} GROUP BY ALL)
GROUP BY commodity
