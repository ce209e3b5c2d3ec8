SELECT code, log_day, tag_id, ts, seq, raw_value,
       count(*) OVER (PARTITION BY code, tag_id, ts) AS line_count
FROM (SELECT DISTINCT code, log_day, tag_id, ts, seq, raw_value
      FROM sensor_readings WHERE ts::DATE = log_day)
QUALIFY seq = max(seq) OVER (PARTITION BY code, tag_id, ts)
