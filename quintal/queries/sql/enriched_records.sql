-- Every typed quote with all derived columns.
WITH quotes AS (SELECT * FROM price_records)
SELECT * FROM ${derived_columns}
