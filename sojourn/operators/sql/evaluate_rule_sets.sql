WITH frames AS ${frame_rows}, rules AS ${known_rules}
SELECT * FROM ${rule_intervals}
