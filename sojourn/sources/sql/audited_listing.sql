-- The raw file audit. SQL can't open archives, so this starts from a listing(source_kind, file_path,
-- size_bytes, plant_no, code, log_day, flaw) whose flaw is 'bad_path', 'unreadable' or null.
SELECT source_kind, file_path, size_bytes,
       CASE WHEN flaw = 'bad_path' THEN flaw
            WHEN e.code IS NULL THEN 'unknown_unit'
            WHEN l.plant_no != if(plant_id = 'P04', 4, 3) THEN 'wrong_plant'
            WHEN NOT EXISTS (FROM ${usable_runs} r WHERE r.code = l.code
                             AND l.log_day BETWEEN op_start::DATE AND op_end::DATE) THEN 'no_run'
            WHEN source_kind = 'zip'
                 AND EXISTS (FROM tag_files f WHERE starts_with(f.file_path, l.file_path[:-5] || '/'))
            THEN 'shadowed'
            ELSE coalesce(flaw, 'reached') END AS status
FROM listing l LEFT JOIN equipment e ON e.code = l.code
