WITH samples AS (
    FROM ${held_samples} WHERE signal_name = 'current_amp'
    QUALIFY tag_id = max(tag_id) OVER (PARTITION BY code, log_day)
), operating AS MATERIALIZED (
    SELECT code, log_day, tick, epoch(tick) - row_number() OVER (PARTITION BY code, log_day ORDER BY tick) AS stretch
    FROM (SELECT *, unnest(generate_series(date_trunc('second', ts), coalesce(until, ts), INTERVAL 1 SECOND)) AS tick
          FROM samples)
    WHERE tick >= ts AND tick IS DISTINCT FROM until AND num_value >= 10
), covered AS MATERIALIZED (
    SELECT o.*, run_id, count(run_id) OVER (PARTITION BY o.code, log_day, stretch, run_id) AS run_s
    FROM operating o LEFT JOIN ${usable_runs} r ON r.code = o.code AND tick BETWEEN op_start AND op_end
)
SELECT code, min(tick) AS start_time, max(tick) AS end_time, count(DISTINCT tick) AS duration_s,
       first(run_id ORDER BY run_s DESC, run_id) AS run_id, count(*) FILTER (run_id IS NULL) AS unbooked_s
FROM covered
GROUP BY code, log_day, stretch
