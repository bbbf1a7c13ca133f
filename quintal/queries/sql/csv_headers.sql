-- The standardized column names of every CSV file that has a header.
SELECT file_name, list_transform(
    list_transform(
        fields, lambda field: lower(trim(regexp_replace(field, '[^A-Za-z0-9]+', '_', 'g'), '_'))
    ),
    lambda name: CASE name
        WHEN 'district_name' THEN 'district'
        WHEN 'market_name' THEN 'market'
        WHEN 'price_date' THEN 'arrival_date'
        WHEN 'date' THEN 'arrival_date'
        WHEN 'minimum_price' THEN 'min_price'
        WHEN 'maximum_price' THEN 'max_price'
        WHEN 'mode_price' THEN 'modal_price'
        ELSE name
    END
) AS names
FROM ${csv_records}
WHERE place = 1
