WITH flagged AS (
    SELECT *, 0 AS flag FROM ${frame_rows}
    WINDOW so_far AS (PARTITION BY run_id, log_day ORDER BY ts)
    QUALIFY max(if(temp1 > 90, pos, 0)) OVER so_far > max(if(temp1 < 87, pos, 0)) OVER so_far
)
SELECT run_id, start_time, end_time, duration_s FROM ${flagged_stretches} WHERE duration_s >= 30
