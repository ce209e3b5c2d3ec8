-- The stretches of consecutive rows in flagged(run_id, log_day, flag, pos, ts).
SELECT run_id, log_day, flag, min(ts) AS start_time, max(ts) AS end_time,
       date_diff('second', min(ts), max(ts)) + 1 AS duration_s, count(*) AS row_count
FROM (SELECT *, pos - row_number() OVER (PARTITION BY run_id, log_day, flag ORDER BY pos) AS island
      FROM flagged)
GROUP BY run_id, log_day, flag, island
