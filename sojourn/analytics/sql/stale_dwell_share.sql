WITH aged AS (
    SELECT *, (ts > sample_ts + INTERVAL 600 SECONDS) IS TRUE AS stale FROM ${signal_seconds}
), frames AS MATERIALIZED (
    SELECT run_id, log_day, ts, 0 AS pos, list(signal_name) AS present,
           bool_or(stale AND signal_name IN ('current_amp', 'amp_sum', 'dp_level')) AS level_in_doubt,
           max(num_value) FILTER (signal_name = 'current_amp' AND NOT stale) AS current_amp,
           max(num_value) FILTER (signal_name = 'amp_sum' AND NOT stale) AS amp_sum,
           max(state_value) FILTER (signal_name = 'valve' AND NOT stale) AS valve,
           max(num_value) FILTER (signal_name = 'temp1' AND NOT stale) AS temp1,
           max(num_value) FILTER (signal_name = 'temp2' AND NOT stale) AS temp2,
           max(num_value) FILTER (signal_name = 'cw_cv' AND NOT stale) AS cw_cv,
           max(state_value) FILTER (signal_name = 'level_l' AND NOT stale) AS level_l,
           max(state_value) FILTER (signal_name = 'level_ll' AND NOT stale) AS level_ll,
           max(num_value) FILTER (signal_name = 'dp_level' AND NOT stale) AS dp_level
    FROM aged GROUP BY run_id, log_day, ts
), rules AS ${operating_rules},
flagged AS (
    SELECT run_id, rule_id, unnest(generate_series(start_time, end_time, INTERVAL 1 SECOND)) AS ts
    FROM ${dwell_intervals}
)
SELECT run_id, rule_id, count(*) AS duration_s,
       count(*) FILTER (if(split_part(rule_id, '-', 1) LIKE '%PLH', level_in_doubt, flag IS NULL)) AS stale_s,
       100 * stale_s / duration_s AS stale_pct
FROM flagged JOIN frames USING (run_id, ts) LEFT JOIN ${rule_matches} USING (run_id, rule_id, ts)
GROUP BY run_id, rule_id
