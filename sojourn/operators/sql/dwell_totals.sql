WITH intervals AS (SELECT DISTINCT run_id, rule_id, start_time, end_time FROM pending_intervals)
SELECT * FROM ${interval_totals}
