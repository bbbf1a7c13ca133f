SELECT source_file, state, district, market, commodity, variety, grade, state_renamed
FROM ${standardized_rows}
