-- How folders and archives differ. SQL can't open archives, so this starts from their lines, in
-- file_lines and zip_lines(plant_no, code, log_day, tag_id, seq, ts, raw_value).
WITH paired AS (
    SELECT plant_no, code, log_day, tag_id, seq, f.seq AS in_folder, z.seq AS in_zip,
           f.seq IS DISTINCT FROM z.seq OR f.ts IS DISTINCT FROM z.ts
               OR f.raw_value IS DISTINCT FROM z.raw_value AS differs
    FROM file_lines f FULL JOIN zip_lines z USING (plant_no, code, log_day, tag_id, seq)
)
SELECT plant_no, code, log_day, tag_id, count(in_folder) AS folder_lines, count(in_zip) AS zip_lines,
       count(*) FILTER (differs) AS differing_lines, min(seq) FILTER (differs) AS first_diff_seq
FROM paired
SEMI JOIN file_lines USING (plant_no, code, log_day)
SEMI JOIN zip_lines USING (plant_no, code, log_day)
GROUP BY plant_no, code, log_day, tag_id
