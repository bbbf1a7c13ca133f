-- What each line of the insight report is about, without its wording.
SELECT 0 AS ordinal, concat_ws('|', min(arrival_date), max(arrival_date)) AS subject,
    CAST(count(*) AS DOUBLE) AS figure
FROM price_records
UNION ALL
SELECT 1, coalesce(max(concat_ws('|', commodity, state, year_month)), ''), max(change_pct)
FROM ${monthly_price_spikes}
WHERE spike_position = 1
UNION ALL
SELECT 2, commodity, cv_pct FROM ${commodity_volatility} WHERE volatility_position = 1
UNION ALL
SELECT 3, string_agg(concat_ws('|', commodity, state), '|' ORDER BY commodity), NULL
FROM ${cheapest_states}
UNION ALL
SELECT 4, coalesce(max(concat_ws('|', state, market)), ''), max(avg_modal_price)
FROM ${dearest_established_market}
UNION ALL
SELECT 5, string_agg(concat_ws('|', commodity, high_season), '|' ORDER BY commodity), NULL
FROM ${season_patterns}
UNION ALL
SELECT 6, concat_ws('|', top_commodity, top_state), records_flagged FROM ${anomaly_summary}
