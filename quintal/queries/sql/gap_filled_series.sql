WITH observed AS ${crop_median_trend}, days AS (
    SELECT commodity, CAST(
        unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE
    ) AS calendar_date
    FROM observed
    GROUP BY commodity
)
SELECT
    days.commodity, calendar_date,
    earlier.daily_median + (later.daily_median - earlier.daily_median)
        * (calendar_date - earlier.arrival_date)
        / greatest(later.arrival_date - earlier.arrival_date, 1) AS price,
    earlier.arrival_date = calendar_date AS is_observed
FROM days
ASOF JOIN observed AS earlier
    ON days.commodity = earlier.commodity AND calendar_date >= earlier.arrival_date
ASOF JOIN observed AS later
    ON days.commodity = later.commodity AND calendar_date <= later.arrival_date
