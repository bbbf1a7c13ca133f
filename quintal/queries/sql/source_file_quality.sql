WITH copies AS (
    SELECT
        source_file,
        reject_reason IS NULL AS valid,
        row_number() OVER (
            PARTITION BY source_file, state, district, market, commodity, variety, grade,
                arrival_date, min_price, max_price, modal_price
        ) AS copy_number,
        min(source_file) OVER (
            PARTITION BY state, district, market, commodity, variety, grade,
                arrival_date, min_price, max_price, modal_price
        ) AS first_file
    FROM ${judged_rows}
)
SELECT
    source_file,
    count(*) AS input_rows,
    count(*) FILTER (NOT valid) AS rejected_rows,
    count(*) FILTER (valid AND copy_number > 1) AS repeats_within_file,
    count(*) FILTER (valid AND copy_number = 1 AND first_file < source_file)
        AS seen_in_earlier_files,
    count(*) FILTER (valid AND copy_number = 1 AND first_file = source_file) AS kept_quotes
FROM copies
GROUP BY ALL
