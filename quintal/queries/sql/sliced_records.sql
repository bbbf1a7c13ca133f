-- Every enriched quote once for each saved slicer that it passes.
SELECT slicer_id, enriched.*
FROM ${enriched_records} AS enriched
JOIN report_slicers
    ON (date_from IS NULL OR arrival_date >= date_from)
    AND (date_to IS NULL OR arrival_date <= date_to)
    AND (coalesce(len(commodities), 0) = 0 OR list_contains(commodities, commodity))
    AND (coalesce(len(states), 0) = 0 OR list_contains(states, state))
    AND (coalesce(len(seasons), 0) = 0 OR list_contains(seasons, season))
    AND (coalesce(len(varieties), 0) = 0 OR list_contains(varieties, variety))
    AND (coalesce(len(grades), 0) = 0 OR list_contains(grades, grade))
