WITH days AS ${holdout_split}, baselines AS (
    SELECT commodity, list_avg(max_by(price, arrival_date, 7)) AS baseline_price
    FROM days
    WHERE enough_history AND split_role = 'train'
    GROUP BY ALL
)
SELECT
    commodity, baseline_price,
    avg(abs(price - baseline_price)) AS mae,
    sqrt(avg((price - baseline_price) ** 2)) AS rmse,
    avg(100 * abs(price - baseline_price) / price) AS mape,
    min(arrival_date) AS test_start,
    max(arrival_date) AS test_end,
    CAST(count(*) AS INTEGER) AS test_days
FROM days
JOIN baselines USING (commodity)
WHERE split_role = 'test'
GROUP BY ALL
