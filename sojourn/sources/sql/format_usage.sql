-- The time formats of each unit. SQL can't open archives, so this starts from elected(plant_no, code, log_day,
-- time_format, ambiguous, line_count, valid_lines), which has a row for every file and member with lines.
SELECT plant_no, code, time_format,
       min(log_day) AS first_day, max(log_day) AS last_day,
       count(*) AS files, count(*) FILTER (ambiguous) AS ambiguous_files,
       sum(line_count) AS line_count, sum(valid_lines) AS valid_lines
FROM elected
GROUP BY ALL
