WITH open_days AS (
    SELECT feed_id, commodity, request_date
    FROM ${fetch_completeness}
    JOIN fetch_runs USING (run_id)
    GROUP BY ALL
    HAVING bool_and(status <> 'complete')
), starts AS (
    SELECT *, request_date - 1 IS DISTINCT FROM lag(request_date) OVER (
        PARTITION BY feed_id, commodity ORDER BY request_date
    ) AS starts_stretch
    FROM open_days
), stretches AS (
    SELECT *, max(request_date) FILTER (starts_stretch) OVER (
        PARTITION BY feed_id, commodity ORDER BY request_date
    ) AS from_date
    FROM starts
)
SELECT
    feed_id, commodity, from_date,
    max(request_date) AS to_date, CAST(count(*) AS INTEGER) AS open_days
FROM stretches
GROUP BY ALL
