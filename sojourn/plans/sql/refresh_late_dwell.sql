WITH on_time AS (
    SELECT * FROM sensor_readings WHERE landed_at <= ts + INTERVAL 24 HOURS
), earlier AS (
    WITH sensor_readings AS (SELECT * FROM on_time) SELECT * FROM ${dwell_report}
)
SELECT run_id, rule_id, earlier.duration_s AS old_s, later.duration_s AS new_s,
       CASE WHEN old_s IS NULL THEN 'inserted' WHEN new_s IS NULL THEN 'deleted'
            WHEN old_s = new_s THEN 'unchanged' ELSE 'updated' END AS outcome
FROM earlier FULL JOIN ${dwell_report} later USING (run_id, rule_id)
