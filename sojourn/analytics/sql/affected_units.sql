-- The exact counts that the monthly sketches estimate.
SELECT category, coalesce(month_name, 'ALL') AS period_name, count(*) AS interval_count,
       count(DISTINCT run_id) AS run_count, count(DISTINCT code) AS unit_count
FROM (SELECT *, split_part(rule_id, '-', 1) AS category, strftime(start_time, '%Y-%m') AS month_name
      FROM stored_intervals LEFT JOIN production_runs USING (run_id))
GROUP BY category, ROLLUP (month_name)
