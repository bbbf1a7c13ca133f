WITH quotes AS (
    SELECT *, median(modal_price) OVER (PARTITION BY commodity) AS middle FROM price_records
), months AS (
    SELECT
        commodity, state, middle, date_trunc('month', arrival_date) AS month,
        count(*) AS quotes,
        count(*) FILTER (modal_price < middle / 4) AS suspects,
        sum(modal_price) FILTER (modal_price < middle / 4) AS suspect_sum
    FROM quotes
    GROUP BY ALL
    HAVING suspects > quotes / 2
), starts AS (
    SELECT *, month - INTERVAL 1 MONTH IS DISTINCT FROM lag(month) OVER (
        PARTITION BY commodity, state ORDER BY month
    ) AS starts_stretch
    FROM months
), stretches AS (
    SELECT *, max(month) FILTER (starts_stretch) OVER (
        PARTITION BY commodity, state ORDER BY month
    ) AS first_month
    FROM starts
)
SELECT
    commodity, state,
    strftime(first_month, '%Y-%m') AS from_month,
    strftime(max(month), '%Y-%m') AS to_month,
    CAST(sum(quotes) AS BIGINT) AS entries,
    CAST(sum(suspects) AS BIGINT) AS suspect_entries,
    sum(suspect_sum) / sum(suspects) AS suspect_avg_price,
    max(middle) / suspect_avg_price AS implied_factor
FROM stretches
GROUP BY commodity, state, first_month
