WITH options AS (SELECT true AS zero_fill, false AS until_latest)
SELECT * FROM ${aligned_intervals}
