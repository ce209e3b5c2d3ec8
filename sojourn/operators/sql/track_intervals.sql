WITH flagged AS (
    SELECT run_id, log_day, pos, ts, flag
    FROM ${frame_rows} UNPIVOT (state FOR flag IN (valve, level_l, level_ll))
    WHERE state = 'ON'
)
SELECT run_id, flag AS flag_name, start_time, end_time, duration_s FROM ${flagged_stretches}
