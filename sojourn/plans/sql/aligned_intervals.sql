-- The intervals of the operating rules in the readings, under options(zero_fill, until_latest).
WITH frames AS (
    SELECT * FROM ${aligned_frames} WHERE list_has_all(present, ['current_amp', 'amp_sum', 'valve'])
), rules AS ${operating_rules}
SELECT * EXCLUDE (rule_set) FROM ${rule_intervals}
