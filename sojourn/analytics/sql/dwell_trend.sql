WITH runs AS (
    SELECT run_id, code, row_number() OVER (PARTITION BY code ORDER BY op_start, run_id) AS pos
    FROM production_runs SEMI JOIN stored_summaries USING (run_id)
    WHERE code IS NOT NULL AND op_start IS NOT NULL
), history AS (
    SELECT run_id, rule_id, code, pos, coalesce(duration_s, 0) AS duration_s,
           count(*) FILTER (s.duration_s IS NULL) OVER (PARTITION BY code, rule_id ORDER BY pos) AS clears
    FROM runs
    JOIN (SELECT DISTINCT code, rule_id FROM runs JOIN stored_summaries USING (run_id)) USING (code)
    LEFT JOIN stored_summaries s USING (run_id, rule_id)
)
SELECT run_id, rule_id, code, duration_s,
       avg(duration_s) OVER (PARTITION BY code, rule_id ORDER BY pos
                             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline_s,
       count(*) FILTER (duration_s > 0) OVER (PARTITION BY code, rule_id, clears ORDER BY pos) AS streak
FROM history
