WITH states AS (
    SELECT
        slicer_id, state, coalesce(commodity, '(all)') AS crop,
        count(*) AS entries,
        count(*) FILTER (anomaly_flag = 1) AS anomalies,
        avg(modal_price) AS price,
        CAST(dense_rank() OVER (
            PARTITION BY slicer_id, commodity ORDER BY round(avg(modal_price), 8) DESC
        ) AS INTEGER) AS state_rank
    FROM ${sliced_records}
    GROUP BY slicer_id, state, ROLLUP (commodity)
), scales AS (
    SELECT slicer_id, quantile_cont(price, 0.05) AS low, quantile_cont(price, 0.95) AS high
    FROM states
    WHERE crop = '(all)'
    GROUP BY ALL
)
SELECT
    slicer_id, 'map' AS panel, CAST(feature_id AS VARCHAR) AS label, '(all)' AS commodity, state,
    coalesce(entries, 0) AS market_entries, coalesce(anomalies, 0) AS anomaly_count,
    price AS avg_modal_price, anomalies / entries AS anomaly_rate, state_rank,
    CASE
        WHEN price IS NULL THEN NULL
        WHEN high = low THEN 0
        ELSE least(1, greatest(0, (price - low) / (high - low)))
    END AS shade
FROM (SELECT slicer_id, feature_id, state FROM report_slicers, ${state_price_map})
LEFT JOIN (SELECT * FROM states WHERE crop = '(all)') USING (slicer_id, state)
LEFT JOIN scales USING (slicer_id)
UNION ALL
SELECT slicer_id, 'matrix', state, crop, state, entries, anomalies, price, anomalies / entries,
    state_rank, NULL
FROM states
WHERE crop <> '(all)'
