WITH levels AS (SELECT *, 0 AS flag, 40 AS dpl1, 5 AS dpl2 FROM ${frame_rows})
SELECT run_id, start_time, end_time, hit_count, count(*) AS flagged_rows
FROM ${level_segments} JOIN signal_frames USING (run_id)
WHERE ts BETWEEN start_time AND end_time
GROUP BY ALL
