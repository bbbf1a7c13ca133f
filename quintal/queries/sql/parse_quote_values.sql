SELECT
    source_file,
    delivered.arrival_date AS date_text,
    delivered.min_price AS min_price_text,
    delivered.max_price AS max_price_text,
    delivered.modal_price AS modal_price_text,
    arrival_date, min_price, max_price, modal_price
FROM ${standardized_rows}
