SELECT
    file_name AS source_file,
    nullif(fields[list_position(names, 'state')], '') AS state,
    nullif(fields[list_position(names, 'district')], '') AS district,
    nullif(fields[list_position(names, 'market')], '') AS market,
    nullif(fields[list_position(names, 'commodity')], '') AS commodity,
    nullif(fields[list_position(names, 'variety')], '') AS variety,
    nullif(fields[list_position(names, 'grade')], '') AS grade,
    nullif(fields[list_position(names, 'arrival_date')], '') AS arrival_date,
    nullif(fields[list_position(names, 'min_price')], '') AS min_price,
    nullif(fields[list_position(names, 'max_price')], '') AS max_price,
    nullif(fields[list_position(names, 'modal_price')], '') AS modal_price
FROM ${csv_records}
JOIN ${csv_headers} USING (file_name)
JOIN ${csv_header_check} USING (file_name)
WHERE status = 'ok' AND place > 1
