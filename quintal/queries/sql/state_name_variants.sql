SELECT
    delivered.state AS raw_state, state, state_renamed,
    count(*) AS row_count, count(DISTINCT source_file) AS source_files
FROM ${standardized_rows}
WHERE commodity IS NOT NULL AND delivered.state IS NOT NULL
GROUP BY ALL
