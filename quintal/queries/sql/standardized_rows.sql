-- Every raw row with its standardized names and parsed values, and the delivered row as a struct.
WITH trimmed AS (
    SELECT
        raw_quotes AS delivered,
        list_transform([state, district, market, commodity, variety, grade], lambda text: CASE
            WHEN NOT list_contains([
                'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ], text)
            THEN nullif(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        END) AS texts,
        trim(arrival_date, ' ' || chr(9)) AS day,
        list_transform([min_price, max_price, modal_price], lambda text: CASE
            WHEN regexp_full_match(text, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
                AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE)
        END) AS prices
    FROM raw_quotes
), parsed AS (
    SELECT
        *,
        list_transform(texts[1:3], lambda text: array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(text, '[\s\v\x85\pZ]+', ' ', 'g'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
            ),
            lambda run: upper(run[1]) || lower(run[2:])
        ), '')) AS places,
        CAST(CASE
            WHEN regexp_full_match(
                day, '\d{4}[-/]\d\d?[-/]\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
            ) THEN try_strptime(replace(regexp_extract(day, '^[^ T]+'), '/', '-'), '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
            WHEN regexp_full_match(day, '\d\d?[ -][A-Za-z]{3}[ -]\d{4}')
                THEN try_strptime(replace(day, '-', ' '), '%d %b %Y')
            WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(day, ['%m/%d/%Y', '%d/%m/%Y'])
        END AS DATE) AS any_date
    FROM trimmed
), renamed AS (
    SELECT *, CASE places[1]
        WHEN 'Chattisgarh' THEN 'Chhattisgarh'
        WHEN 'Gao' THEN 'Goa'
        WHEN 'Jammu & Kashmir' THEN 'Jammu and Kashmir'
        WHEN 'Jammu And Kashmir' THEN 'Jammu and Kashmir'
        WHEN 'Orissa' THEN 'Odisha'
        WHEN 'Tamilnadu' THEN 'Tamil Nadu'
        WHEN 'Uttrakhand' THEN 'Uttarakhand'
    END AS canonical_state
    FROM parsed
)
SELECT
    delivered,
    delivered.source_file AS source_file,
    coalesce(canonical_state, places[1]) AS state,
    places[2] AS district,
    places[3] AS market,
    list_filter(
        ['Onion', 'Tomato', 'Potato', 'Wheat', 'Rice'], lambda crop: lower(crop) = lower(texts[4])
    )[1] AS commodity,
    coalesce(texts[5], 'Unknown') AS variety,
    coalesce(texts[6], 'Unknown') AS grade,
    CASE WHEN year(any_date) BETWEEN 1678 AND 2261 THEN any_date END AS arrival_date,
    prices[1] AS min_price,
    prices[2] AS max_price,
    prices[3] AS modal_price,
    canonical_state IS NOT NULL AS state_renamed
FROM renamed
