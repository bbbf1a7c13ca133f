WITH faults AS (
    SELECT
        file_name,
        [
            'state', 'district', 'market', 'commodity', 'variety', 'grade', 'arrival_date',
            'min_price', 'max_price', 'modal_price'
        ] AS required,
        list_filter(names, lambda name: len(list_filter(names, lambda other: other = name)) > 1)
            AS doubled,
        list_filter(required, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(names, lambda name: NOT list_contains(required, name)) AS extra
    FROM ${csv_headers}
)
SELECT
    file_name,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN required IS NULL THEN 'empty'
        WHEN len(doubled) > 0 THEN 'duplicate_columns'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    array_to_string(list_sort(list_distinct(doubled)), ',') AS duplicate_columns,
    array_to_string(list_sort(missing), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct(extra)), ',') AS extra_columns
FROM quote_files
LEFT JOIN faults USING (file_name)
