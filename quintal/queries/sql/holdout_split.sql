WITH numbered AS (
    SELECT
        commodity, arrival_date, daily_median AS price,
        CAST(row_number() OVER (PARTITION BY commodity ORDER BY arrival_date) AS INTEGER)
            AS day_number,
        count(*) OVER (PARTITION BY commodity) AS days,
        days - least(90, greatest(30, round(days / 5))) AS training_days
    FROM ${crop_median_trend}
)
SELECT
    commodity, arrival_date, price, day_number,
    if(day_number <= training_days, 'train', 'test') AS split_role,
    training_days >= 90 AS enough_history
FROM numbered
