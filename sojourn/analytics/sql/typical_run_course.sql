WITH placed AS (
    SELECT *, if(plant_id = 'P04', 4, 3) AS plant_no,
           100 * date_diff('second', min(ts) OVER run, ts)
               // (date_diff('second', min(ts) OVER run, max(ts) OVER run) + 1) AS progress_pct
    FROM ${frame_rows} JOIN equipment USING (code) WINDOW run AS (PARTITION BY run_id)
), means AS (
    SELECT plant_no, signal_name, progress_pct, avg(value) AS mean
    FROM (UNPIVOT placed ON current_amp, amp_sum, temp1, temp2, cw_cv, dp_level INTO NAME signal_name VALUE value)
    WHERE value != 0 OR signal_name IN ('current_amp', 'amp_sum', 'cw_cv')
    GROUP BY plant_no, signal_name, progress_pct, run_id
)
SELECT plant_no, signal_name, progress_pct::INT AS progress_pct, count(*) AS run_count,
       quantile_cont(mean, 0.1) AS low_value, quantile_cont(mean, 0.5) AS typical_value,
       quantile_cont(mean, 0.9) AS high_value
FROM means GROUP BY ALL
