WITH options AS (SELECT true AS zero_fill, false AS until_latest)
SELECT * EXCLUDE (log_day, pos) REPLACE (coalesce(array_to_string(present, ','), '') AS present)
FROM ${aligned_frames}
