WITH seconds AS (
    SELECT plant_no, category, ts, count(DISTINCT code) AS affected_units
    FROM (SELECT plant_no, code, split_part(rule_id, '-', 1) AS category,
                 unnest(generate_series(start_time, end_time, INTERVAL 1 SECOND)) AS ts
          FROM stored_intervals JOIN ${usable_runs} USING (run_id))
    GROUP BY ALL
), stretches AS (
    SELECT plant_no, category, min(ts) AS start_time, max(ts) AS end_time, affected_units
    FROM (SELECT *, epoch(ts) - row_number() OVER (PARTITION BY plant_no, category, affected_units ORDER BY ts) AS gap
          FROM seconds)
    GROUP BY plant_no, category, affected_units, gap
)
SELECT s.*, count(DISTINCT code) AS running_units
FROM stretches s LEFT JOIN ${usable_runs} r ON r.plant_no = s.plant_no AND start_time BETWEEN op_start AND op_end
GROUP BY ALL
