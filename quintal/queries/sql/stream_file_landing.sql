WITH raw_quotes AS MATERIALIZED ${csv_files_load}
SELECT
    file_name, status,
    count(source_file) AS rows_loaded,
    count(source_file) FILTER (reject_reason IS NULL) AS rows_valid
FROM ${csv_header_check}
LEFT JOIN ${judged_rows} ON source_file = file_name
WHERE status <> 'ignored'
GROUP BY ALL
