WITH quotes AS (
    SELECT *, unnest([len('2024-03'), len('2024')]) AS label_length
    FROM (SELECT *, max(arrival_date) OVER () AS last_date FROM price_records)
), later AS (
    SELECT commodity, strftime(arrival_date, '%Y-%m')[:label_length] AS period_label,
        avg(modal_price) AS avg_modal_price
    FROM quotes
    GROUP BY ALL
), earlier AS (
    SELECT
        commodity,
        strftime(arrival_date + INTERVAL 1 YEAR, '%Y-%m')[:label_length] AS period_label,
        avg(modal_price) AS previous_price
    FROM quotes
    WHERE year(arrival_date) + 1 < year(last_date)
        OR month(arrival_date) < month(last_date)
        OR month(arrival_date) = month(last_date)
            AND (day(arrival_date) <= day(last_date) OR last_date = last_day(last_date))
    GROUP BY ALL
)
SELECT *, (avg_modal_price - previous_price) / previous_price AS yoy_change
FROM later
LEFT JOIN earlier USING (commodity, period_label)
