-- The intervals of rules in frames.
WITH matches AS MATERIALIZED ${rule_matches},
levels AS (SELECT * FROM matches WHERE category LIKE '%PLH'),
flagged AS (
    SELECT * FROM matches WHERE category NOT LIKE '%PLH'
    UNION ALL
    SELECT l.* FROM levels l JOIN ${level_segments} USING (run_id, log_day, flag)
    WHERE ts BETWEEN start_time AND end_time
)
SELECT rule_set, run_id, rule_id, start_time, end_time, duration_s
FROM ${flagged_stretches} JOIN rules USING (flag)
