WITH runs AS (
    SELECT
        run_id, end_date,
        count(*) FILTER (status <> 'complete') AS incomplete_requests,
        CASE
            WHEN count(status) = 0 THEN 'up_to_date'
            WHEN incomplete_requests = 0 THEN 'succeeded'
            ELSE 'failed'
        END AS outcome
    FROM ${fetch_plan}
    LEFT JOIN ${fetch_completeness} USING (run_id)
    GROUP BY run_id, end_date
)
SELECT
    run_id, feed_id, outcome, incomplete_requests,
    max(end_date) FILTER (outcome = 'succeeded') OVER (
        PARTITION BY feed_id ORDER BY started_at, run_id
    ) AS last_ingested_date
FROM runs
JOIN fetch_runs USING (run_id)
