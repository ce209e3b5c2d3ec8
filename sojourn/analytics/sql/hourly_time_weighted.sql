WITH pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS held
    FROM (SELECT *, unnest(range(date_trunc('hour', ts), until, INTERVAL 1 HOUR)) AS hour_start
          FROM ${held_samples} WHERE num_value IS NOT NULL)
)
SELECT code, tag_id, hour_start, sum(held) / 1e6 AS covered_s,
       sum(held * num_value) / sum(held) AS mean_value,
       min(num_value) AS min_value, max(num_value) AS max_value
FROM pieces GROUP BY ALL
