-- The clean quotes among the fetched records, whose slash dates put the day first.
WITH raw_quotes AS MATERIALIZED (
    SELECT file_label AS source_file, * REPLACE (
        regexp_replace(arrival_date, '^[ \t]*(\d\d?)/(\d\d?)/(\d{4})[ \t]*$', '\3-\2-\1')
            AS arrival_date
    )
    FROM ${live_fetch_landing}
)
SELECT * FROM ${clean_quotes}
