WITH RECURSIVE screened AS (
    SELECT
        price_record_id, commodity, modal_price, 0 AS screen_round,
        0e0 AS round_mean, 0e0 AS round_std, 0e0 AS price_z_score
    FROM price_records
    UNION ALL
    SELECT
        price_record_id, commodity, modal_price, screen_round + 1,
        avg(modal_price) OVER crop,
        stddev_samp(modal_price) OVER crop,
        (modal_price - avg(modal_price) OVER crop) / nullif(stddev_samp(modal_price) OVER crop, 0)
    FROM screened
    WHERE screen_round < 5 AND abs(price_z_score) <= 2
    WINDOW crop AS (PARTITION BY commodity)
)
SELECT * FROM screened WHERE abs(price_z_score) > 2
