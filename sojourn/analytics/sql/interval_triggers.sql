WITH verdicts AS MATERIALIZED (
    SELECT run_id, rule_id, log_day, ts, concat_ws(',',
        CASE WHEN CASE category[1] WHEN 'B' THEN amp_sum < ampsum AND current_amp < amp
                                   WHEN 'D' THEN current_amp BETWEEN amp1 AND amp2
                                   ELSE amp_sum >= ampsum AND current_amp < amp END THEN NULL
             WHEN current_amp IS NULL OR amp_sum IS NULL AND category[1] != 'D' THEN 'phase_missing'
             ELSE 'phase' END,
        CASE WHEN CASE category[3:] WHEN 'TD' THEN temp1 < tz1 OR temp2 < tz2
                                    WHEN 'TI' THEN temp1 > tz1 OR temp2 > tz2
                                    WHEN 'CWO' THEN cw_cv > cw
                                    ELSE level_l = lv1 OR level_ll = lv2 END THEN NULL
             WHEN CASE category[3:] WHEN 'CWO' THEN cw_cv IS NULL
                                    WHEN 'LLU' THEN level_l IS NULL OR level_ll IS NULL
                                    ELSE temp1 IS NULL OR temp2 IS NULL END THEN 'signal_missing'
             ELSE 'signal' END,
        CASE WHEN category = 'E_LLU' OR valve = pv THEN NULL
             WHEN valve IS NULL THEN 'valve_missing'
             ELSE 'valve' END) AS failing
    FROM ${frame_rows}, ${operating_rules} WHERE category NOT LIKE '%PLH'
), neighbours AS (
    SELECT *, lag(failing, 1, 'edge') OVER series AS earlier, lead(failing, 1, 'edge') OVER series AS later
    FROM verdicts WINDOW series AS (PARTITION BY run_id, rule_id, log_day ORDER BY ts)
)
SELECT i.run_id, i.rule_id, start_time, end_time, a.earlier AS started_by, b.later AS ended_by
FROM ${classify_intervals} i
JOIN neighbours a ON a.run_id = i.run_id AND a.rule_id = i.rule_id AND a.ts = start_time
JOIN neighbours b ON b.run_id = i.run_id AND b.rule_id = i.rule_id AND b.ts = end_time
