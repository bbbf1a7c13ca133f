-- Walks through the attempts one at a time, as a client would.
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT
        run_id, request_date, commodity, page_offset, attempt, response_id, http_status,
        CASE WHEN http_status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN len(json_extract(body, '$.records[*]')) END
        END::INTEGER AS record_count
    FROM api_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_id, request_date, commodity, page_offset, attempt ORDER BY response_id
    ) = 1
), made AS (
    SELECT *, unnest(['Onion', 'Tomato', 'Potato', 'Wheat', 'Rice']) AS commodity,
        0 AS page_offset, 1 AS attempt
    FROM (
        SELECT run_id, page_limit,
            unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS request_date
        FROM ${fetch_plan}
        JOIN fetch_runs USING (run_id)
    )
    UNION ALL
    SELECT run_id, page_limit, request_date, commodity,
        page_offset + if(record_count IS NULL, 0, page_limit),
        if(record_count IS NULL, attempt + 1, 1)
    FROM made
    LEFT JOIN answers USING (run_id, request_date, commodity, page_offset, attempt)
    WHERE coalesce(record_count >= page_limit, attempt < 4)
)
SELECT
    run_id, request_date, commodity, page_offset, attempt, response_id, http_status,
    record_count IS NOT NULL AS good, record_count,
    if(record_count IS NULL AND attempt < 4, 2 ** attempt, 0.5) AS wait_seconds
FROM made
LEFT JOIN answers USING (run_id, request_date, commodity, page_offset, attempt)
