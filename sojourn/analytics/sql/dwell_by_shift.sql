SELECT code, split_part(rule_id, '-', 1) AS category,
       time_bucket(INTERVAL 8 HOURS, ts, TIMESTAMP '2000-01-01 06:00:00') AS shift_start,
       count(DISTINCT ts) AS dwell_s
FROM ${stored_seconds} JOIN production_runs USING (run_id)
WHERE code IS NOT NULL
GROUP BY ALL
