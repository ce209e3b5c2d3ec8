-- The minutes that the early warning rates, and what happened after each.
WITH frames AS ${frame_rows},
runs AS (
    SELECT run_id,
           row_number() OVER (ORDER BY min(ts) DESC, run_id DESC) <= ceil(count(*) OVER () / 4) AS held_out
    FROM frames GROUP BY run_id
)
SELECT run_id, ts, held_out,
       EXISTS (FROM frames later WHERE later.run_id = f.run_id AND later.temp1 > 90
               AND later.ts > f.ts AND later.ts <= f.ts + INTERVAL 300 SECONDS) AS overheats
FROM frames f JOIN runs USING (run_id)
WHERE second(ts) = 0 AND temp1 <= 90
