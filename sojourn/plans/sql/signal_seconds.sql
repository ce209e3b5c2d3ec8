-- Every logged signal's value in every aligned second of a run, and the time of the sample behind it.
WITH samples AS (
    SELECT * FROM ${held_samples}
    QUALIFY tag_id = max(tag_id) OVER (PARTITION BY code, log_day, signal_name)
), grid AS (
    SELECT run_id, code, log_day, ts, signal_name, signal_name IN ('valve', 'level_l', 'level_ll') AS is_state
    FROM ${run_seconds}
    JOIN ${grid_bounds} USING (code, log_day)
    JOIN (SELECT DISTINCT code, log_day, signal_name FROM samples) USING (code, log_day)
    WHERE ts BETWEEN grid_start AND grid_end
)
SELECT g.* EXCLUDE (is_state), s.ts AS sample_ts,
       if(s.ts IS NULL AND NOT is_state, 0, num_value) AS num_value,
       if(s.ts IS NULL AND is_state, '0', state_value) AS state_value
FROM grid g LEFT JOIN samples s
  ON s.code = g.code AND s.log_day = g.log_day AND s.signal_name = g.signal_name
 AND g.ts >= s.ts AND g.ts < coalesce(until, 'infinity')
