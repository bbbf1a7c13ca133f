SELECT
    state, district, market,
    count(*) AS entries,
    avg(modal_price) AS avg_modal_price,
    avg(overall) AS overall_price,
    avg(by_crop) AS crop_mix_price,
    avg(by_grade) AS grade_mix_price,
    avg(by_month) AS like_for_like_price,
    avg(modal_price) / avg(overall) AS raw_ratio,
    avg(modal_price) / avg(by_month) AS premium_ratio
FROM (
    SELECT
        *,
        avg(modal_price) OVER () AS overall,
        avg(modal_price) OVER (PARTITION BY commodity) AS by_crop,
        avg(modal_price) OVER (PARTITION BY commodity, kind) AS by_grade,
        avg(modal_price) OVER (PARTITION BY commodity, kind, date_trunc('month', arrival_date))
            AS by_month
    FROM (
        SELECT *, [coalesce(variety, 'Unknown'), coalesce(grade, 'Unknown')] AS kind
        FROM price_records
    )
)
GROUP BY ALL
