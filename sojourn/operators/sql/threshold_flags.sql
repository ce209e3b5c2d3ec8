WITH frames AS ${frame_rows},
rules AS (SELECT * FROM ${operating_rules} WHERE category NOT LIKE '%PLH')
SELECT run_id, ts, rule_id, category FROM ${rule_matches}
