WITH levels AS (SELECT *, 0 AS flag, 40 AS dpl1, 5 AS dpl2 FROM ${frame_rows})
SELECT run_id, ts, dp_level, window_min FROM ${level_hits}
