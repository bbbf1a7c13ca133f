WITH days AS (
    SELECT
        commodity, state, district, market, arrival_date,
        avg(modal_price) AS price,
        avg(avg(modal_price)) OVER (
            PARTITION BY commodity, state, district, arrival_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS neighbour_price,
        100 * abs(price - neighbour_price) / neighbour_price AS gap
    FROM price_records
    GROUP BY commodity, state, district, market, arrival_date
)
SELECT
    commodity, state, district, market,
    count(*) AS compared_days,
    count(*) FILTER (gap > 30 + 1e-9) AS diverging_days,
    max(arrival_date) FILTER (gap > 30 + 1e-9) AS last_diverging_date,
    avg(gap) AS avg_gap_pct
FROM days
WHERE gap IS NOT NULL
GROUP BY ALL
