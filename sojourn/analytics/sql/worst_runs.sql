SELECT rule_id,
       row_number() OVER (PARTITION BY rule_id
                          ORDER BY occur_pct DESC, duration_s DESC, run_id)::INT AS place,
       run_id, code, duration_s, occur_pct
FROM stored_summaries LEFT JOIN production_runs USING (run_id)
WHERE occur_pct IS NOT NULL
QUALIFY place <= 10
