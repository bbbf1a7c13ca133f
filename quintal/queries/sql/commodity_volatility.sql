SELECT *, CAST(row_number() OVER (ORDER BY cv_pct DESC NULLS LAST, commodity) AS INTEGER)
    AS volatility_position
FROM (
    SELECT
        commodity,
        count(*) AS observations,
        avg(modal_price) AS mean_price,
        stddev_samp(modal_price) AS std_price,
        100 * std_price / mean_price AS cv_pct,
        stddev_pop(modal_price) / mean_price AS volatility_index
    FROM price_records
    GROUP BY commodity
)
