SELECT code, signal_name, floor(reading / 5)::BIGINT * 5 AS band_low, count(*) AS dwell_s,
       100 * sum(dwell_s) OVER (PARTITION BY code, signal_name ORDER BY band_low DESC)
           / sum(dwell_s) OVER (PARTITION BY code, signal_name) AS at_or_above_pct
FROM ${frame_rows} UNPIVOT (reading FOR signal_name IN (temp1, temp2, dp_level))
GROUP BY code, signal_name, band_low
