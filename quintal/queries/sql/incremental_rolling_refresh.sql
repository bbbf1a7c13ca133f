WITH records AS (
    SELECT *, loaded_at > max(loaded_at) OVER () - INTERVAL 7 DAYS AS is_new FROM price_records
), stored AS (
    WITH price_records AS (SELECT * FROM records WHERE NOT is_new)
    SELECT * FROM ${market_rolling_30d}
)
SELECT
    commodity, state, district, market, arrival_date,
    stored.rolling_30d_avg AS previous_rolling_30d_avg,
    rebuilt.rolling_30d_avg,
    if(stored.entries IS NULL, 'insert', 'update') AS change_type
FROM ${market_rolling_30d} AS rebuilt
LEFT JOIN stored USING (commodity, state, district, market, arrival_date)
WHERE EXISTS (
    SELECT 1
    FROM records
    WHERE is_new
        AND records.commodity = rebuilt.commodity AND records.state = rebuilt.state
        AND records.district = rebuilt.district AND records.market = rebuilt.market
        AND records.arrival_date BETWEEN rebuilt.arrival_date - 29 AND rebuilt.arrival_date
)
