WITH runs AS (
    SELECT
        *,
        CAST(started_at AS DATE) AS today,
        CASE WHEN json_valid(watermark_file) THEN watermark_file ->> 'last_ingested_date' END
            AS noted,
        CASE WHEN regexp_full_match(noted, '\d{4}-\d\d-\d\d') THEN try_cast(noted AS DATE) END
            AS watermark,
        CASE
            WHEN single_date IS NOT NULL THEN 'single'
            WHEN days_back <> 0 THEN 'days_back'
            WHEN full_refresh THEN 'full'
            WHEN watermark IS NOT NULL THEN 'incremental'
            ELSE 'first'
        END AS fetch_mode
    FROM fetch_runs
)
SELECT
    run_id, feed_id, fetch_mode,
    CASE fetch_mode
        WHEN 'single' THEN single_date
        WHEN 'days_back' THEN today - days_back
        WHEN 'full' THEN today - 365
        WHEN 'incremental' THEN watermark + 1
        ELSE today - 7
    END AS start_date,
    coalesce(single_date, today) AS end_date,
    5 * greatest(end_date - start_date + 1, 0) AS request_count,
    CASE
        WHEN request_count = 0 THEN NULL
        WHEN fetch_mode = 'single' THEN CAST(start_date AS VARCHAR)
        WHEN fetch_mode = 'full' THEN concat('full_', start_date, '_to_', end_date)
        ELSE concat(start_date, '_to_', end_date)
    END AS file_label
FROM runs
