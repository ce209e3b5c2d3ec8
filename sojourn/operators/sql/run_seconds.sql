-- Every whole second of every usable run.
SELECT run_id, code, ts::DATE AS log_day, ts
FROM (SELECT *, unnest(generate_series(date_trunc('second', op_start), op_end, INTERVAL 1 SECOND)) AS ts
      FROM ${usable_runs})
WHERE ts >= op_start
