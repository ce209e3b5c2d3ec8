WITH covered AS (
    SELECT rule_set, run_id, split_part(rule_id, '-', 1) AS category,
           unnest(generate_series(start_time, end_time, INTERVAL 1 SECOND)) AS ts
    FROM ${evaluate_rule_sets}
)
SELECT run_id, category, count(*) FILTER (initial AND operating) AS both_s,
       count(*) FILTER (NOT operating) AS initial_only_s,
       count(*) FILTER (NOT initial) AS operating_only_s, both_s / count(*) AS agreement
FROM (SELECT run_id, category, ts, bool_or(rule_set = 'initial') AS initial,
             bool_or(rule_set = 'operating') AS operating
      FROM covered GROUP BY ALL)
GROUP BY run_id, category
