WITH lines AS (
    SELECT *, coalesce(ts::DATE = log_day, false) AS on_day,
           seq < max(seq) OVER (PARTITION BY code, log_day, tag_id, ts) AS rewritten
    FROM (SELECT *, count(*) AS copies FROM sensor_readings GROUP BY ALL)
)
SELECT code, tag_id, coalesce(status, 'unknown') AS catalog_status,
       sum(copies)::BIGINT AS row_count, count(*) AS line_count,
       count(*) FILTER (NOT on_day) AS bad_time_lines,
       count(*) FILTER (coalesce(raw_value, '') = '') AS blank_lines,
       count(*) FILTER (raw_value = 'System.__error') AS error_lines,
       count(*) FILTER (on_day AND rewritten) AS superseded_lines,
       count(*) FILTER (on_day AND landed_at > ts + INTERVAL 24 HOURS) AS late_lines
FROM lines LEFT JOIN ${resolve_tag_catalog} USING (tag_id)
GROUP BY ALL
