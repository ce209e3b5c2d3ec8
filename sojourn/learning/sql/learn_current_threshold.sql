WITH counts AS (
    SELECT code, current_amp AS amp, count(*) AS n FROM ${frame_rows} WHERE amp IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT code, cut.amp AS cut, v.amp <= cut.amp AS idle, v.amp, v.n,
           sum(v.n * v.amp) OVER side / sum(v.n) OVER side AS mean
    FROM counts cut JOIN counts v USING (code)
    WINDOW side AS (PARTITION BY code, cut.amp, v.amp <= cut.amp)
), splits AS (
    SELECT code, cut, sum(n * (amp - mean) ^ 2) AS error,
           sum(n) FILTER (idle)::BIGINT AS idle_rows, sum(n) FILTER (NOT idle)::BIGINT AS load_rows,
           min(mean) AS idle_mean, max(mean) AS load_mean
    FROM sides GROUP BY code, cut HAVING load_rows > 0
)
SELECT DISTINCT ON (code)
       code, idle_rows, load_rows, idle_mean, load_mean, (idle_mean + load_mean) / 2 AS amp_limit
FROM splits
QUALIFY error <= min(error) OVER (PARTITION BY code) * (1 + 1e-12)
ORDER BY code, cut
