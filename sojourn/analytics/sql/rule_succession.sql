WITH lags AS (
    SELECT a.rule_id, b.rule_id AS next_rule_id, run_id, a.start_time, total,
           min(date_diff('second', a.end_time, b.start_time)) AS lag_s
    FROM (SELECT *, count(*) OVER (PARTITION BY rule_id) AS total FROM stored_intervals) a
    JOIN stored_intervals b USING (run_id)
    WHERE a.rule_id != b.rule_id AND date_diff('second', a.end_time, b.start_time) BETWEEN 1 AND 300
    GROUP BY ALL
)
SELECT rule_id, next_rule_id, count(*) AS followed_count, count(*) / total AS followed_share,
       avg(lag_s) AS mean_lag_s
FROM lags GROUP BY rule_id, next_rule_id, total
