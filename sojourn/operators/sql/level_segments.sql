-- The hunting segments of levels.
SELECT run_id, log_day, flag, min(ts) AS start_time, max(ts) AS end_time, count(*) AS hit_count
FROM ${level_hits}
GROUP BY run_id, log_day, flag, segment
