WITH samples AS ${clean_readings}
SELECT a.code, a.tag_id, a.ts, a.num_value AS temp1, b.ts AS match_ts, b.num_value AS temp2
FROM (SELECT * FROM samples WHERE signal_name = 'temp1') a
LEFT JOIN (SELECT * FROM samples WHERE signal_name = 'temp2' AND num_value IS NOT NULL) b
  ON b.code = a.code AND b.log_day = a.log_day
QUALIFY row_number() OVER (PARTITION BY a.code, a.tag_id, a.ts
                           ORDER BY abs(epoch_us(b.ts) - epoch_us(a.ts)), b.ts, b.tag_id DESC) = 1
