WITH RECURSIVE numbers AS (
    SELECT code, tag_id, num_value FROM ${clean_readings} WHERE num_value IS NOT NULL
), kept AS (
    SELECT *, 0 AS pass FROM numbers
    UNION ALL
    SELECT code, tag_id, num_value, pass + 1 FROM kept WHERE pass < 10
    WINDOW sensor AS (PARTITION BY code, tag_id)
    QUALIFY abs(num_value - avg(num_value) OVER sensor) <= 3 * stddev_pop(num_value) OVER sensor + 1e-6
), passes AS (
    SELECT code, tag_id, pass, count(*) AS n, avg(num_value) AS mean, stddev_pop(num_value) AS deviation
    FROM kept GROUP BY ALL
)
SELECT code, tag_id, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept_count,
       max(n) - min(n) AS dropped_count, arg_max(mean, pass) AS mean_value,
       arg_max(mean - 3 * deviation, pass) AS lower_limit, arg_max(mean + 3 * deviation, pass) AS upper_limit
FROM passes GROUP BY code, tag_id
