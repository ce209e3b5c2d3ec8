-- The frames without NaN, each row with its day and its position in the run and day.
-- NaN is found by its text, because on some Parquet columns DuckDB's isnan is wrongly always false.
SELECT * REPLACE (if(current_amp::VARCHAR LIKE '%nan', NULL, current_amp) AS current_amp,
                  if(amp_sum::VARCHAR LIKE '%nan', NULL, amp_sum) AS amp_sum,
                  if(temp1::VARCHAR LIKE '%nan', NULL, temp1) AS temp1,
                  if(temp2::VARCHAR LIKE '%nan', NULL, temp2) AS temp2,
                  if(cw_cv::VARCHAR LIKE '%nan', NULL, cw_cv) AS cw_cv,
                  if(dp_level::VARCHAR LIKE '%nan', NULL, dp_level) AS dp_level),
       ts::DATE AS log_day,
       row_number() OVER (PARTITION BY run_id, ts::DATE ORDER BY ts) AS pos
FROM signal_frames
