WITH lacking AS (
    SELECT run_id, log_day, rule_id,
           [s FOR s IN ['current_amp', 'amp_sum', 'valve'] IF s NOT IN present] AS required,
           [s FOR s IN CASE category[3:] WHEN 'CWO' THEN ['cw_cv']
                                         WHEN 'LLU' THEN ['level_l', 'level_ll']
                                         WHEN 'PLH' THEN ['dp_level']
                                         ELSE ['temp1', 'temp2'] END IF s NOT IN present] AS own
    FROM (SELECT DISTINCT run_id, ts::DATE AS log_day, present FROM signal_frames), ${operating_rules}
)
SELECT run_id, log_day, rule_id,
       CASE WHEN len(required) > 0 THEN 'day_skipped'
            WHEN len(own) > 0 THEN 'rule_skipped' ELSE 'ready' END AS status,
       coalesce(array_to_string(list_sort(required || own), ','), '') AS absent_signals
FROM lacking
