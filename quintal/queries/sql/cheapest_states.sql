WITH cheapest AS (
    SELECT
        commodity, state, avg(modal_price) AS avg_modal_price, count(*) AS observations,
        count(*) OVER (PARTITION BY commodity) AS eligible_states
    FROM price_records
    GROUP BY commodity, state
    HAVING observations >= 30
    QUALIFY row_number() OVER (PARTITION BY commodity ORDER BY avg(modal_price), state) = 1
)
SELECT * REPLACE (coalesce(eligible_states, 0) AS eligible_states)
FROM (SELECT DISTINCT commodity FROM price_records)
LEFT JOIN cheapest USING (commodity)
