WITH settings AS (
    SELECT unnest(['all', 'flagged', 'unflagged']) AS setting, unnest([NULL, 1, 0]) AS wanted
), views AS (
    SELECT slicer_id, a.setting AS anomaly_filter, v.setting AS volatility_filter,
        a.wanted AS anomalous, v.wanted AS volatile
    FROM report_slicers, settings AS a, settings AS v
), labelled AS (
    SELECT
        views.*, anomaly_flag, price_volatility_flag,
        unnest(['total', 'state', 'commodity', 'market']) AS panel,
        unnest(['(all)', state, commodity, market]) AS label
    FROM views
    LEFT JOIN ${sliced_records} AS passing
        ON views.slicer_id = passing.slicer_id
        AND anomaly_flag = coalesce(anomalous, anomaly_flag)
        AND price_volatility_flag = coalesce(volatile, price_volatility_flag)
)
SELECT
    slicer_id, anomaly_filter, volatility_filter, panel, label,
    count(anomaly_flag) AS market_entries,
    count(*) FILTER (anomaly_flag = 1) AS anomaly_count,
    count(*) FILTER (price_volatility_flag = 1) AS volatile_count,
    avg(anomaly_flag) AS anomaly_rate
FROM labelled
WHERE label IS NOT NULL
GROUP BY slicer_id, anomaly_filter, volatility_filter, panel, label
QUALIFY panel <> 'market' OR 5 >= dense_rank() OVER (
    PARTITION BY slicer_id, anomaly_filter, volatility_filter, panel ORDER BY market_entries DESC
)
