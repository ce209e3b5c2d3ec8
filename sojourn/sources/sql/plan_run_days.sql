WITH days AS (
    SELECT *, unnest(generate_series(op_start::DATE, op_end::DATE, INTERVAL 1 DAY))::DATE AS log_day
    FROM ${usable_runs}
), paths AS (
    SELECT run_id, log_day, code, format('p0{}/{}/{}', plant_no, code, strftime(log_day, '%Y%m%d')) AS day_path
    FROM days
)
SELECT *, CASE WHEN day_path || '/' IN (SELECT regexp_extract(file_path, '^([^/]*/){3}') FROM tag_files)
               THEN 'folder'
               WHEN day_path || '.zip' IN (SELECT file_path FROM day_archives) THEN 'zip'
               ELSE 'missing' END AS source_kind
FROM paths
