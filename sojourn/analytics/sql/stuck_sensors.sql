SELECT code, tag_id, min(ts) AS start_time, max(ts) AS end_time, signal_name,
       count(*) AS sample_count, num_value
FROM (SELECT *, row_number() OVER (PARTITION BY code, log_day, tag_id ORDER BY ts)
                - row_number() OVER (PARTITION BY code, log_day, tag_id, num_value ORDER BY ts) AS island
      FROM ${clean_readings} WHERE signal_name IN ('temp1', 'temp2', 'dp_level'))
WHERE num_value IS NOT NULL
GROUP BY code, log_day, tag_id, signal_name, num_value, island
HAVING sample_count >= 10 AND end_time >= start_time + INTERVAL 600 SECONDS
