-- The too-hot intervals during operation under each of limits(temp_limit).
WITH flagged AS (
    SELECT run_id, log_day, pos, ts, temp_limit AS flag
    FROM ${frame_rows} JOIN limits ON greatest(temp1, temp2) > temp_limit
    WHERE valve = 'ON' AND current_amp BETWEEN 10 AND 20 AND list_has_all(present, ['temp1', 'temp2'])
)
SELECT code, flag AS temp_limit, run_id, duration_s
FROM ${flagged_stretches} JOIN (SELECT DISTINCT run_id, code FROM signal_frames) USING (run_id)
