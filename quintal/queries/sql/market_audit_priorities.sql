SELECT *, CAST(dense_rank() OVER (ORDER BY converging_quotes DESC) AS INTEGER) AS audit_rank
FROM (
    SELECT
        state, district, market,
        count(*) AS entries,
        count(*) FILTER (anomaly_flag = 1) AS anomalies,
        count(*) FILTER (price_volatility_flag = 1) AS volatile_quotes,
        count(*) FILTER (price_consistency_flag = 1) AS inconsistent_quotes,
        count(*) FILTER (anomaly_flag + price_volatility_flag + price_consistency_flag >= 2)
            AS converging_quotes
    FROM ${enriched_records}
    GROUP BY ALL
)
