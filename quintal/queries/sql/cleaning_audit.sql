WITH quotes AS MATERIALIZED ${clean_quotes}, account AS (
    SELECT
        count(*) AS input_rows,
        count(DISTINCT source_file) AS source_files,
        count(*) FILTER (reject_reason = 'non_target_commodity') AS removed_non_target_commodity,
        count(*) FILTER (reject_reason = 'missing_critical') AS removed_missing_critical,
        count(*) FILTER (reject_reason = 'non_positive_price') AS removed_non_positive_price,
        count(*) FILTER (reject_reason = 'max_below_min') AS removed_max_below_min,
        count(*) FILTER (reject_reason IS NULL) - (SELECT count(*) FROM quotes)
            AS duplicate_rows_removed,
        (SELECT count(*) FROM quotes) AS output_rows,
        count(*) FILTER (state_renamed AND commodity IS NOT NULL) AS states_renamed
    FROM ${judged_rows}
), coverage AS (
    SELECT
        min(arrival_date) AS date_min,
        max(arrival_date) AS date_max,
        string_agg(DISTINCT commodity, ',' ORDER BY commodity) AS commodities,
        count(*) FILTER (anomaly_flag = 1) AS anomaly_rows,
        count(*) FILTER (price_volatility_flag = 1) AS volatility_flag_rows,
        count(*) FILTER (price_consistency_flag = 1) AS modal_outside_range_rows
    FROM ${derived_columns}
)
SELECT * FROM account POSITIONAL JOIN coverage
