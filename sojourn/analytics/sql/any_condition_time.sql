SELECT run_id, count(*) AS any_s, count(*) FILTER (active > 1) AS multi_s, max(active) AS peak_rules,
       any_s / (nullif(op_hour, 0) * 3600) * 100 AS any_pct
FROM (SELECT run_id, ts, count(*) AS active FROM ${stored_seconds} GROUP BY ALL)
LEFT JOIN production_runs USING (run_id)
GROUP BY run_id, op_hour
