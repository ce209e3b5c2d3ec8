WITH frames AS ${frame_rows}, rules AS (SELECT * FROM ${operating_rules} WHERE category LIKE '%CWO')
SELECT * EXCLUDE (rule_set) FROM ${rule_intervals}
