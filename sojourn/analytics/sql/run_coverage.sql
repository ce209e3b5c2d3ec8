WITH days AS (
    SELECT code, log_day, list_has_all(list(signal_name), ['current_amp', 'amp_sum', 'valve']) AS whole
    FROM ${clean_readings} GROUP BY code, log_day
), classed AS (
    SELECT run_id, CASE WHEN ts BETWEEN grid_start AND grid_end THEN if(whole, 'evaluated', 'skipped')
                        WHEN ts BETWEEN grid_start AND latest_end THEN 'cut' ELSE 'no_data' END AS fate
    FROM ${run_seconds} LEFT JOIN ${grid_bounds} USING (code, log_day) LEFT JOIN days USING (code, log_day)
)
SELECT run_id, count(fate) AS run_s,
       count(*) FILTER (fate = 'evaluated') AS evaluated_s, count(*) FILTER (fate = 'skipped') AS skipped_s,
       count(*) FILTER (fate = 'cut') AS cut_s, count(*) FILTER (fate = 'no_data') AS no_data_s
FROM ${usable_runs} LEFT JOIN classed USING (run_id)
GROUP BY run_id
