-- The hunting hits of levels(run_id, log_day, flag, ts, dp_level, dpl1, dpl2), with their segment.
WITH points AS (
    SELECT *, epoch_us(ts) AS t, round(dpl1 * 60e6)::BIGINT AS lookback,
           dense_rank() OVER (ORDER BY run_id, log_day, flag) AS series,
           row_number() OVER (PARTITION BY run_id, log_day, flag ORDER BY ts) AS i
    FROM (SELECT run_id, log_day, flag, ts, dp_level, dpl1, dpl2 FROM levels
          QUALIFY (dp_level = lag(dp_level) OVER (PARTITION BY run_id, log_day, flag ORDER BY ts))
                  IS NOT TRUE)
), targets AS (
    SELECT series, i AS e, t - lookback AS x FROM points
    UNION ALL
    SELECT series, 0, t + lookback FROM points WHERE i = 1
), closest AS (
    -- A series has under 100,000 points, so this orders them by distance and then by number.
    SELECT series, e, min(abs(t - x) * 100000 + i) % 100000 AS s
    FROM targets JOIN points USING (series)
    GROUP BY series, e
), minima AS (
    SELECT n.series, n.e - 1 AS i, min(dp_level) AS window_min
    FROM closest n
    JOIN closest warm_up ON warm_up.series = n.series AND warm_up.e = 0 AND n.e >= warm_up.s
    JOIN points p ON p.series = n.series AND p.i BETWEEN n.s AND n.e - 2
    GROUP BY ALL
), hits AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY series ORDER BY ts) AS pause
    FROM points JOIN minima USING (series, i)
    WHERE abs(dp_level - window_min) > dpl2
)
SELECT run_id, log_day, flag, ts, dp_level, window_min,
       count(*) FILTER (pause > INTERVAL 100 SECONDS) OVER (PARTITION BY series ORDER BY ts) AS segment
FROM hits
