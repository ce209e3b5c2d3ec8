WITH covered AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY run_id, rule_id ORDER BY ts) AS pause
    FROM ${stored_seconds}
), episodes AS (
    SELECT run_id, rule_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS active_s
    FROM (SELECT *, count(*) FILTER (pause > INTERVAL 100 SECONDS)
                        OVER (PARTITION BY run_id, rule_id ORDER BY ts) AS episode
          FROM covered)
    GROUP BY run_id, rule_id, episode
)
SELECT run_id, rule_id, e.start_time, e.end_time, count(*) AS interval_count, active_s
FROM episodes e JOIN stored_intervals i USING (run_id, rule_id)
WHERE i.start_time BETWEEN e.start_time AND e.end_time
GROUP BY ALL
