WITH months AS (
    SELECT
        commodity, state, date_trunc('month', arrival_date) AS month,
        avg(modal_price) AS price, count(*) AS observations
    FROM price_records
    GROUP BY ALL
    HAVING observations >= 30
), changes AS (
    SELECT
        commodity, state,
        strftime(later.month, '%Y-%m') AS year_month,
        later.price AS avg_modal_price,
        later.observations,
        earlier.price AS previous_price,
        earlier.observations AS previous_observations,
        100 * (later.price - earlier.price) / earlier.price AS change_pct,
        earlier.price < 0.25 * middle AS baseline_suspect
    FROM months AS later
    JOIN months AS earlier USING (commodity, state)
    JOIN (SELECT commodity, median(modal_price) AS middle FROM price_records GROUP BY ALL)
        USING (commodity)
    WHERE earlier.month + INTERVAL 1 MONTH = later.month
)
SELECT *, CAST(row_number() OVER (ORDER BY change_pct DESC, commodity, state, year_month)
    AS INTEGER) AS spike_position
FROM changes
