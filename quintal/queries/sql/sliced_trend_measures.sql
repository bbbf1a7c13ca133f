WITH shown_days AS (
    SELECT slicer_id, calendar_date
    FROM ${star_model_build}
    JOIN report_slicers
        ON (date_from IS NULL OR calendar_date >= date_from)
        AND (date_to IS NULL OR calendar_date <= date_to)
        AND (coalesce(len(seasons), 0) = 0 OR list_contains(seasons, season))
), undated_slicers AS (
    SELECT * REPLACE (NULL::DATE AS date_from, NULL::DATE AS date_to, []::VARCHAR[] AS seasons)
    FROM report_slicers
), any_day AS (
    WITH report_slicers AS (SELECT * FROM undated_slicers)
    SELECT slicer_id, arrival_date, modal_price FROM ${sliced_records}
), averages AS (
    SELECT
        slicer_id, last_date,
        avg(modal_price) FILTER ((slicer_id, arrival_date) IN (FROM shown_days)) AS price,
        avg(modal_price) FILTER (
            (slicer_id, CAST(arrival_date + INTERVAL 1 MONTH AS DATE)) IN (FROM shown_days)
        ) AS month_ago,
        avg(modal_price) FILTER (
            (slicer_id, CAST(arrival_date + INTERVAL 1 YEAR AS DATE)) IN (FROM shown_days)
        ) AS year_ago,
        avg(modal_price) FILTER (arrival_date BETWEEN last_date - 29 AND last_date) AS closing
    FROM report_slicers
    LEFT JOIN (SELECT slicer_id, max(calendar_date) AS last_date FROM shown_days GROUP BY ALL)
        USING (slicer_id)
    LEFT JOIN any_day USING (slicer_id)
    GROUP BY ALL
)
SELECT
    slicer_id,
    price AS avg_modal_price,
    (price - month_ago) / month_ago AS mom_change,
    (price - year_ago) / year_ago AS yoy_change,
    last_date,
    closing AS rolling_avg_price
FROM averages
