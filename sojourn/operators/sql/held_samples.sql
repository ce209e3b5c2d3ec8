-- The clean samples, each with the time of its sensor's next sample that day.
SELECT *, lead(ts) OVER (PARTITION BY code, log_day, tag_id ORDER BY ts) AS until
FROM ${clean_readings}
