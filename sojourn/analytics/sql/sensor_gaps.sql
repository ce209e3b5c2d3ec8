WITH moments AS (
    SELECT DISTINCT run_id, tag_id, unnest([op_start, ts, op_end]) AS gap_start
    FROM sensor_readings JOIN ${usable_runs} USING (code)
    WHERE ts::DATE = log_day AND ts BETWEEN op_start AND op_end
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM (SELECT *, lead(gap_start) OVER (PARTITION BY run_id, tag_id ORDER BY gap_start) AS gap_end
      FROM moments)
WHERE gap_s > 600
