WITH covered AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS total FROM ${stored_seconds})
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS overlap_s,
       count(DISTINCT run_id) AS run_count, overlap_s / (a.total + b.total - overlap_s) AS jaccard
FROM covered a JOIN covered b USING (run_id, ts)
WHERE a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.total, b.total
