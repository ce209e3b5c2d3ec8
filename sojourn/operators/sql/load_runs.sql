SELECT run_id, r.code,
       CASE WHEN e.code IS NULL THEN NULL WHEN plant_id = 'P04' THEN 4 ELSE 3 END AS plant_no,
       op_start, op_end, op_hour,
       CASE WHEN e.code IS NULL THEN 'no_equipment'
            WHEN op_start IS NULL OR op_end IS NULL THEN 'no_time'
            WHEN op_end < op_start THEN 'reversed'
            ELSE 'usable' END AS status
FROM production_runs r LEFT JOIN equipment e ON e.code = r.code
