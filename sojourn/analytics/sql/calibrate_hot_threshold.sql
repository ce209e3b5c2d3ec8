WITH limits AS (SELECT unnest(range(801)) / 4 AS temp_limit),
alarms AS (
    SELECT code, frame_rows, temp_limit,
           coalesce(sum(duration_s) FILTER (duration_s >= 60), 0)::BIGINT AS alarm_s
    FROM (SELECT * FROM (SELECT code, count(*) AS frame_rows FROM signal_frames GROUP BY code), limits)
    LEFT JOIN ${too_hot_stretches} USING (code, temp_limit)
    GROUP BY ALL
)
SELECT code, frame_rows,
       min(temp_limit) FILTER (50 * alarm_s <= frame_rows) AS temp_limit,
       arg_min(alarm_s, temp_limit) FILTER (50 * alarm_s <= frame_rows) AS alarm_s
FROM alarms GROUP BY code, frame_rows
