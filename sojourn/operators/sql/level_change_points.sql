WITH frames AS ${frame_rows}
SELECT f.run_id, f.ts, f.dp_level
FROM frames f LEFT JOIN frames p ON p.run_id = f.run_id AND p.log_day = f.log_day AND p.pos = f.pos - 1
WHERE 'dp_level' IN f.present AND (f.dp_level = p.dp_level) IS NOT TRUE
