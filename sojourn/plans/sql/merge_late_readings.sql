SELECT code, tag_id, ts, seq, raw_value,
       CASE WHEN on_time_seq IS NULL THEN 'inserted'
            WHEN on_time_seq < seq THEN 'updated' ELSE 'kept' END AS outcome
FROM ${dedupe_readings}
LEFT JOIN (SELECT code, log_day, tag_id, ts, max(seq) AS on_time_seq FROM sensor_readings
           WHERE landed_at <= ts + INTERVAL 24 HOURS GROUP BY ALL) USING (code, log_day, tag_id, ts)
