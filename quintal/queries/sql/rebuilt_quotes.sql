-- The clean quotes of the raw table and the archived files; live files write the day first.
WITH delivered AS MATERIALIZED (
    SELECT * REPLACE (if(
        starts_with(source_file, 'live_'),
        regexp_replace(arrival_date, '^[ \t]*(\d\d?)/(\d\d?)/(\d{4})[ \t]*$', '\3-\2-\1'),
        arrival_date
    ) AS arrival_date)
    FROM (SELECT * EXCLUDE (landed_at) FROM raw_quotes UNION ALL SELECT * FROM ${csv_files_load})
)
SELECT * FROM (WITH raw_quotes AS (SELECT * FROM delivered) SELECT * FROM ${clean_quotes})
