WITH intervals AS (SELECT * FROM stored_intervals)
SELECT run_id, rule_id, s.duration_s, s.occur_pct, i.duration_s AS interval_s, i.occur_pct AS interval_pct,
       CASE WHEN run_id NOT IN (SELECT run_id FROM production_runs) THEN 'unknown_run'
            WHEN s.run_id IS NULL THEN 'no_summary'
            WHEN i.run_id IS NULL THEN 'no_intervals'
            WHEN s.duration_s != i.duration_s THEN 'other_duration'
            WHEN s.occur_pct IS NOT DISTINCT FROM i.occur_pct
                 OR abs(s.occur_pct - i.occur_pct) <= 1e-6 THEN 'consistent'
            ELSE 'other_share' END AS finding
FROM stored_summaries s FULL JOIN ${interval_totals} i USING (run_id, rule_id)
