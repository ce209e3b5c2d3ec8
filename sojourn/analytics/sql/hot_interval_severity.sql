SELECT run_id, rule_id, start_time, end_time, max(greatest(temp1, temp2)) AS peak_temp,
       first(ts ORDER BY greatest(temp1, temp2) DESC, ts) AS peak_time,
       sum(greatest(temp1 - tz1, temp2 - tz2)) AS degree_seconds
FROM ${hot_liquid_intervals} JOIN ${operating_rules} USING (rule_id) JOIN ${frame_rows} USING (run_id)
WHERE ts BETWEEN start_time AND end_time
GROUP BY ALL
