WITH unclosed AS MATERIALIZED (
    SELECT run_id, code, op_start,
           (SELECT min(op_start) FROM production_runs n WHERE n.code = r.code AND n.op_start > r.op_start) AS next_start
    FROM production_runs r SEMI JOIN equipment USING (code)
    WHERE op_start IS NOT NULL AND op_end IS NULL
), logged AS MATERIALIZED (
    -- Every day stands alone, so a run can be stated as one booking per logged day.
    SELECT run_id, code, greatest(op_start, log_day) AS op_start,
           least(next_start, log_day + 1) - INTERVAL 1 MICROSECOND AS op_end, NULL AS op_hour
    FROM unclosed JOIN (SELECT DISTINCT code, log_day FROM sensor_readings) USING (code)
    WHERE log_day >= op_start::DATE AND log_day < coalesce(next_start, 'infinity')
), totals AS (
    WITH production_runs AS (FROM logged)
    SELECT run_id, rule_id, count(*) AS intervals, sum(duration_s)::BIGINT AS seconds
    FROM ${dwell_intervals} GROUP BY ALL
)
SELECT u.*, (SELECT count(*) FROM logged l WHERE l.run_id = u.run_id) AS logged_days,
       rule_id, coalesce(intervals, 0) AS interval_count, coalesce(seconds, 0) AS duration_s
FROM unclosed u LEFT JOIN totals USING (run_id)
