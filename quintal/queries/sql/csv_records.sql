-- Every non-blank record of every CSV file, numbered from 1, as a list of unquoted fields.
WITH files AS (
    SELECT file_name, list_filter(
        regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+'),
        lambda line: NOT regexp_full_match(line, '[ \t]*\r?')
    ) AS lines
    FROM quote_files
    WHERE ends_with(file_name, '.csv')
), records AS (
    SELECT file_name, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files
)
SELECT file_name, place, list_transform(
    regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',(("[^"]*"|[^",])*)', 1),
    lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS fields
FROM records
