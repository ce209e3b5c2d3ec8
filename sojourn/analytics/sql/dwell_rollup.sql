WITH rolled AS (
    SELECT plant, code, run_month, category, sum(duration_s)::BIGINT AS duration_s,
           count(DISTINCT run_id) AS run_count
    FROM (SELECT *, plant_no::VARCHAR AS plant, strftime(op_start, '%Y-%m') AS run_month,
                 split_part(rule_id, '-', 1) AS category
          FROM stored_summaries JOIN ${usable_runs} USING (run_id))
    GROUP BY category, ROLLUP (plant, code, run_month)
)
SELECT * REPLACE (coalesce(plant, 'ALL') AS plant, coalesce(code, 'ALL') AS code,
                  coalesce(run_month, 'ALL') AS run_month),
       100 * duration_s / sum(duration_s) OVER (PARTITION BY plant, code, run_month) AS share_pct
FROM rolled
