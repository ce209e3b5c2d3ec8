SELECT rule_id, count(DISTINCT run_id) AS run_count, count(*) AS interval_count,
       sum(duration_s)::BIGINT AS duration_s, min(start_time) AS first_time, max(end_time) AS last_time
FROM ${classify_intervals} GROUP BY rule_id
