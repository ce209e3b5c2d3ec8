WITH limits AS (SELECT unnest(range(70, 100))::INT AS temp_limit)
SELECT code, temp_limit, count(run_id) AS interval_count,
       coalesce(sum(duration_s), 0)::BIGINT AS duration_s, count(DISTINCT run_id) AS run_count
FROM (SELECT * FROM (SELECT DISTINCT code FROM signal_frames), limits)
LEFT JOIN ${too_hot_stretches} USING (code, temp_limit)
GROUP BY ALL
