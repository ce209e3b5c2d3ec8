WITH known AS (
    SELECT run_id, ts, temp1 AS x, current_amp AS z, nullif(temp2, 0) AS y
    FROM ${frame_rows} WHERE temp1 != 0 AND current_amp IS NOT NULL
), fit AS (
    SELECT avg(x) AS mean_x, avg(z) AS mean_z, avg(y) AS mean_y,
           if(corr(x, z) ^ 2 < 1 - 1e-12, var_pop(x) * var_pop(z) - covar_pop(x, z) ^ 2, NULL) AS determinant,
           (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / determinant AS b,
           (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / determinant AS c
    FROM known WHERE y IS NOT NULL
)
SELECT run_id, ts, mean_y + b * (x - mean_x) + c * (z - mean_z) AS temp2_estimate
FROM known, fit WHERE y IS NULL
