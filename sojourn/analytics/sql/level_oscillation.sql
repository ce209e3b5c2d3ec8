WITH levels AS (
    SELECT run_id, log_day, epoch(ts::TIME) AS t, dp_level - avg(dp_level) OVER series AS x
    FROM ${frame_rows} WHERE dp_level != 0
    WINDOW series AS (PARTITION BY run_id, log_day)
    QUALIFY count(*) OVER series >= 600 AND min(dp_level) OVER series < max(dp_level) OVER series
), waves AS (
    SELECT run_id, log_day, count(*) AS value_count, p::INT AS period_s,
           2 * sqrt(sum(x * cos(2 * pi() * t / p)) ^ 2 + sum(x * sin(2 * pi() * t / p)) ^ 2) / count(*) AS amplitude,
           amplitude ^ 2 / (2 * avg(x * x)) AS strength
    FROM levels, range(20, 301) periods(p) GROUP BY run_id, log_day, p
    QUALIFY amplitude >= max(amplitude) OVER (PARTITION BY run_id, log_day) * (1 - 1e-9)
)
SELECT * FROM waves QUALIFY period_s = min(period_s) OVER (PARTITION BY run_id, log_day)
