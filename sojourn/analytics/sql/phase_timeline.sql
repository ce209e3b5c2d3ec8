WITH flagged AS (
    SELECT *, CASE WHEN amp_sum < 100 AND current_amp < 5 THEN 'B'
                   WHEN amp_sum >= 100 AND current_amp < 5 THEN 'E'
                   WHEN current_amp BETWEEN 10 AND 20 THEN 'D' ELSE 'none' END AS flag
    FROM ${frame_rows}
)
SELECT run_id, start_time, end_time, flag AS phase, duration_s, row_count FROM ${flagged_stretches}
