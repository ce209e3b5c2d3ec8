WITH frames AS (
    SELECT * FROM ${frame_rows} WHERE list_has_all(present, ['current_amp', 'amp_sum', 'valve'])
), rules AS ${known_rules},
figures AS (
    SELECT rule_set, rule_id, count(*) AS intervals, sum(duration_s)::BIGINT AS seconds
    FROM ${rule_intervals} GROUP BY ALL
), settings AS (
    SELECT rule_set, rule_id,
           to_json((if(category[1] = 'D', [amp1, amp2], [ampsum, amp]),
                    if(category IN ('E_LLU', 'B_PLH', 'E_PLH'), NULL, pv),
                    if(category[3] = 'T', [tz1, tz2], NULL),
                    if(category[3:] = 'CWO', cw, NULL),
                    if(category[3:] = 'LLU', [lv1, lv2], NULL),
                    if(category[3:] = 'PLH', [dpl1, dpl2], NULL))) AS needed
    FROM rules
)
SELECT rule_id,
       CASE WHEN bool_and(rule_set = 'operating') THEN 'added'
            WHEN bool_and(rule_set = 'initial') THEN 'removed'
            WHEN count(DISTINCT needed) = 1 THEN 'unchanged' ELSE 'changed' END AS outcome,
       coalesce(max(intervals) FILTER (rule_set = 'initial'), 0) AS old_intervals,
       coalesce(max(seconds) FILTER (rule_set = 'initial'), 0) AS old_s,
       coalesce(max(intervals) FILTER (rule_set = 'operating'), 0) AS new_intervals,
       coalesce(max(seconds) FILTER (rule_set = 'operating'), 0) AS new_s
FROM settings LEFT JOIN figures USING (rule_set, rule_id)
GROUP BY rule_id
