WITH frames AS (
    SELECT * FROM ${frame_rows} WHERE list_has_all(present, ['current_amp', 'amp_sum', 'valve'])
), rules AS ${operating_rules}
SELECT * EXCLUDE (rule_set) FROM ${rule_intervals}
