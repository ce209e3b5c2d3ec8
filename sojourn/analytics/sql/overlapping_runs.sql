SELECT a.run_id AS run_a, b.run_id AS run_b, code,
       greatest(a.op_start, b.op_start) AS overlap_start, least(a.op_end, b.op_end) AS overlap_end,
       a.op_start = b.op_start AND a.op_end = b.op_end AS same_span
FROM production_runs a JOIN production_runs b USING (code)
WHERE a.run_id < b.run_id AND a.op_start <= a.op_end AND b.op_start <= b.op_end
  AND a.op_start <= b.op_end AND b.op_start <= a.op_end
