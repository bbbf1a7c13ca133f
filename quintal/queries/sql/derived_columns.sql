-- Extends a relation named quotes, which the enclosing statement defines, by all derived columns.
WITH days AS (
    SELECT commodity, state, district, market, arrival_date, avg(modal_price) AS daily_avg
    FROM quotes
    GROUP BY ALL
), levels AS (
    SELECT * EXCLUDE (daily_avg), avg(daily_avg) OVER (
        PARTITION BY commodity, state, district, market
        ORDER BY arrival_date RANGE INTERVAL 29 DAYS PRECEDING
    ) AS rolling_30d_avg
    FROM days
), commodities AS (
    SELECT
        commodity,
        avg(modal_price) AS commodity_mean,
        CASE WHEN max(modal_price) > min(modal_price) THEN stddev_samp(modal_price) END
            AS commodity_std,
        count(*) AS commodity_observations
    FROM quotes
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN modal_price < min_price OR modal_price > max_price THEN 1 ELSE 0 END
        AS price_consistency_flag,
    CAST(year(arrival_date) AS INTEGER) AS year,
    CAST(month(arrival_date) AS INTEGER) AS month_number,
    monthname(arrival_date) AS month,
    strftime(arrival_date, '%Y-%m') AS year_month,
    'Q' || quarter(arrival_date) AS quarter,
    CASE
        WHEN month_number BETWEEN 7 AND 10 THEN 'Kharif'
        WHEN month_number BETWEEN 4 AND 6 THEN 'Zaid'
        ELSE 'Rabi'
    END AS season,
    max_price - min_price AS price_range,
    100 * abs(modal_price - rolling_30d_avg) / rolling_30d_avg AS price_deviation_pct,
    CASE WHEN price_deviation_pct > 30 + 1e-9 THEN 1 ELSE 0 END AS price_volatility_flag,
    (modal_price - commodity_mean) / commodity_std AS price_z_score,
    CASE WHEN abs(price_z_score) > 2 THEN 1 ELSE 0 END AS anomaly_flag
FROM quotes
JOIN levels USING (commodity, state, district, market, arrival_date)
JOIN commodities USING (commodity)
