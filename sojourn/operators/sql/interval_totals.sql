-- The totals per run and rule of intervals(run_id, rule_id, start_time, end_time).
SELECT t.*, duration_s / (nullif(op_hour, 0) * 3600) * 100 AS occur_pct
FROM (SELECT run_id, rule_id, count(*) AS interval_count,
             sum(date_diff('second', start_time, end_time) + 1)::BIGINT AS duration_s
      FROM intervals GROUP BY ALL) t
LEFT JOIN production_runs USING (run_id)
