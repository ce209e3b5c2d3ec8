WITH frames AS ${frame_rows}, rules AS (SELECT * FROM ${operating_rules} WHERE category LIKE '%TI')
SELECT * EXCLUDE (rule_set) FROM ${rule_intervals}
