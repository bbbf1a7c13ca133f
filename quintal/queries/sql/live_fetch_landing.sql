SELECT
    response_id, record_index, run_id, feed_id, file_label,
    record ->> 'state' AS state,
    record ->> 'district' AS district,
    record ->> 'market' AS market,
    record ->> 'commodity' AS commodity,
    record ->> 'variety' AS variety,
    record ->> 'grade' AS grade,
    record ->> 'arrival_date' AS arrival_date,
    record ->> 'min_price' AS min_price,
    record ->> 'max_price' AS max_price,
    record ->> 'modal_price' AS modal_price
FROM (
    SELECT
        response_id, run_id,
        CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_index,
        unnest(records) AS record
    FROM ${good_pages}
)
JOIN ${fetch_plan} USING (run_id)
