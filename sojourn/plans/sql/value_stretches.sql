-- Per run, day and signal, the maximal stretches of seconds with one value.
SELECT run_id, signal_name, min(ts) AS start_time, max(ts) AS end_time, num_value, state_value
FROM (SELECT *, epoch(ts) - row_number() OVER (
                    PARTITION BY run_id, log_day, signal_name, num_value + 0, state_value ORDER BY ts) AS island
      FROM ${signal_seconds})
GROUP BY run_id, log_day, signal_name, num_value, state_value, island
