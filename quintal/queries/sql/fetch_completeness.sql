WITH days AS (
    SELECT run_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE)
        AS request_date
    FROM ${fetch_plan}
), planned AS (
    SELECT *, unnest(['Onion', 'Tomato', 'Potato', 'Wheat', 'Rice']) AS commodity FROM days
), tried AS (
    SELECT run_id, request_date, commodity, count(DISTINCT response_id) AS responses
    FROM api_responses
    GROUP BY ALL
), answered AS (
    SELECT
        run_id, request_date, commodity, page_limit,
        list(page_offset) AS offsets,
        min(page_offset) FILTER (
            len(records) < page_limit AND page_offset >= 0 AND page_offset % page_limit = 0
        ) AS last_offset,
        sum(len(records)) AS records
    FROM ${good_pages}
    JOIN fetch_runs USING (run_id)
    GROUP BY ALL
)
SELECT
    run_id, request_date, commodity,
    coalesce(responses, 0) AS attempts,
    coalesce(len(offsets), 0) AS good_pages,
    CAST(coalesce(records, 0) AS BIGINT) AS record_count,
    CASE
        WHEN responses IS NULL THEN 'not_requested'
        WHEN offsets IS NULL THEN 'failed'
        WHEN list_has_all(offsets, generate_series(0, last_offset, page_limit)) THEN 'complete'
        ELSE 'truncated'
    END AS status
FROM planned
LEFT JOIN tried USING (run_id, request_date, commodity)
LEFT JOIN answered USING (run_id, request_date, commodity)
