-- The rows of frames at which each of rules holds; for a hunting rule, at which its phase holds.
SELECT run_id, log_day, pos, ts, flag, rule_id, category, dp_level, dpl1, dpl2
FROM frames, rules
WHERE CASE category[1] WHEN 'B' THEN amp_sum < ampsum AND current_amp < amp
                       WHEN 'D' THEN current_amp BETWEEN amp1 AND amp2
                       WHEN 'E' THEN amp_sum >= ampsum AND current_amp < amp END
  AND (category IN ('E_LLU', 'B_PLH', 'E_PLH') OR valve = pv)
  AND CASE category[3:]
          WHEN 'TD' THEN (temp1 < tz1 OR temp2 < tz2) AND 'temp1' IN present AND 'temp2' IN present
          WHEN 'TI' THEN (temp1 > tz1 OR temp2 > tz2) AND 'temp1' IN present AND 'temp2' IN present
          WHEN 'CWO' THEN cw_cv > cw
          WHEN 'LLU' THEN (level_l = lv1 OR level_ll = lv2)
                          AND 'level_l' IN present AND 'level_ll' IN present
          WHEN 'PLH' THEN true END
