SELECT delivered.* EXCLUDE (landed_at), reject_reason
FROM ${judged_rows}
WHERE reject_reason IS NOT NULL
