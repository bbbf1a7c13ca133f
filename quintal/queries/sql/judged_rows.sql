-- Every standardized row with the first cleaning rule that it breaks.
SELECT *, CASE
    WHEN commodity IS NULL THEN 'non_target_commodity'
    WHEN state IS NULL OR district IS NULL OR market IS NULL OR arrival_date IS NULL
        OR min_price IS NULL OR max_price IS NULL OR modal_price IS NULL THEN 'missing_critical'
    WHEN min_price <= 0 OR max_price <= 0 OR modal_price <= 0 THEN 'non_positive_price'
    WHEN max_price < min_price THEN 'max_below_min'
END AS reject_reason
FROM ${standardized_rows}
