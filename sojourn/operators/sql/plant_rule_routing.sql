WITH frames AS (
    SELECT * FROM ${frame_rows} WHERE list_has_all(present, ['current_amp', 'amp_sum', 'valve'])
), rules AS ${known_rules},
plants AS (
    SELECT DISTINCT run_id, CASE WHEN plant_id = 'P04' THEN 4 ELSE 3 END AS plant_no
    FROM signal_frames JOIN equipment USING (code)
)
SELECT run_id, rule_id, plant_no, rule_set,
       count(*) AS interval_count, sum(duration_s)::BIGINT AS duration_s
FROM ${rule_intervals} JOIN plants USING (run_id)
WHERE rule_set = CASE plant_no WHEN 3 THEN 'operating' WHEN 4 THEN 'initial' END
GROUP BY ALL
