WITH staged AS (
    SELECT source_file, name, nullif(trim(text, ' '), '') AS text
    FROM raw_quotes UNPIVOT INCLUDE NULLS (text FOR name IN (
        state, district, market, commodity, arrival_date, min_price, max_price, modal_price
    ))
)
SELECT
    source_file, name || '_not_null' AS rule_name,
    count(*) AS rows_checked, count(*) FILTER (text IS NULL) AS violations
FROM staged
WHERE name NOT IN ('min_price', 'max_price')
GROUP BY ALL
UNION ALL
SELECT
    source_file, name || '_numeric', count(*),
    count(*) FILTER (NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
FROM staged
WHERE name LIKE '%price'
GROUP BY ALL
