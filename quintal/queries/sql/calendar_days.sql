-- Every day from the first through the last quoted one.
SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE)
    AS calendar_date
FROM price_records
