SELECT
    state, district, market, commodity, variety, grade, arrival_date,
    count(*) AS entries,
    count(DISTINCT (min_price, max_price, modal_price)) AS price_versions,
    CASE WHEN price_versions = 1 THEN 'repeat' ELSE 'differing_prices' END AS conflict_type,
    min(modal_price) AS lowest_modal_price,
    max(modal_price) AS highest_modal_price,
    min(price_record_id) AS first_record_id
FROM (
    SELECT * REPLACE (coalesce(variety, 'Unknown') AS variety, coalesce(grade, 'Unknown') AS grade)
    FROM price_records
)
GROUP BY state, district, market, commodity, variety, grade, arrival_date
HAVING entries > 1
