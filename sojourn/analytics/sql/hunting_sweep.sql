WITH settings AS (
    SELECT dpl1, dpl2, dpl1 * 100 + dpl2 AS flag
    FROM unnest([5, 10, 20, 40]) lookbacks(dpl1), unnest([3, 5, 8]) jumps(dpl2)
), levels AS (SELECT *, ts::DATE AS log_day FROM ${level_change_points}, settings)
SELECT code, dpl1, dpl2, coalesce(sum(hit_count), 0)::BIGINT AS hit_count,
       count(start_time) AS segment_count,
       coalesce(sum(date_diff('second', start_time, end_time) + 1), 0)::BIGINT AS hunting_s
FROM (SELECT * FROM (SELECT DISTINCT run_id, code FROM signal_frames), settings)
LEFT JOIN ${level_segments} USING (run_id, flag)
GROUP BY ALL
