SELECT export_name, row_count, CAST(market_entries AS BIGINT) AS market_entries
FROM (
    SELECT '01_state_commodity_avg_prices', count(*), sum(market_entries)
    FROM ${state_commodity_prices}
    UNION ALL
    SELECT '02_top_10_expensive_markets', count(*), sum(market_entries) FROM ${dearest_markets}
    UNION ALL
    SELECT '03_bottom_10_cheapest_markets', count(*), sum(market_entries) FROM ${cheapest_markets}
    UNION ALL
    SELECT '04_monthly_price_aggregation', count(*), sum(market_entries) FROM ${monthly_prices}
    UNION ALL
    SELECT '05_season_price_comparison', count(*), sum(market_entries) FROM ${season_prices}
    UNION ALL
    SELECT '06_anomaly_flagged_records', count(*), NULL FROM ${anomaly_records}
    UNION ALL
    SELECT '07_state_price_rankings', count(*), sum(market_entries) FROM ${state_price_ranks}
    UNION ALL
    SELECT '08_year_over_year_price_change', count(*), NULL FROM ${yearly_price_change}
) AS exports (export_name, row_count, market_entries)
