WITH slashed AS (
    SELECT source_file, try_cast(string_split(arrival_date, '/') AS INTEGER[]) AS parts
    FROM raw_quotes
    WHERE starts_with(source_file, 'live_')
        AND regexp_full_match(arrival_date, '[ \t]*\d\d?/\d\d?/\d{4}[ \t]*')
), counted AS (
    SELECT
        source_file,
        make_date(parts[3], parts[2], parts[1]) AS true_date,
        make_date(parts[3], parts[1], parts[2]) AS misread_date,
        count(*) AS row_count
    FROM slashed
    WHERE parts[1] BETWEEN 1 AND 12 AND parts[2] BETWEEN 1 AND 12 AND parts[1] <> parts[2]
        AND parts[3] BETWEEN 1678 AND 2261
    GROUP BY ALL
)
SELECT * EXCLUDE (row_count), CAST(misread_date - true_date AS INTEGER) AS shift_days, row_count
FROM counted
