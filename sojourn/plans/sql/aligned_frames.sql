-- One-second frames from the readings, under options(zero_fill, until_latest).
WITH samples AS (
    SELECT * FROM ${held_samples}
    WHERE signal_name IN ('current_amp', 'amp_sum', 'valve', 'temp1', 'temp2', 'cw_cv',
                          'level_l', 'level_ll', 'dp_level')
    QUALIFY tag_id = max(tag_id) OVER (PARTITION BY code, log_day, signal_name)
), grid AS (
    SELECT run_id, code, log_day, ts, signal_name, zero_fill
    FROM ${run_seconds}
    JOIN ${grid_bounds} USING (code, log_day)
    LEFT JOIN (SELECT DISTINCT code, log_day, signal_name FROM samples) USING (code, log_day), options
    WHERE ts BETWEEN grid_start AND if(until_latest, latest_end, grid_end)
), held AS (
    SELECT g.*,
           if(s.ts IS NULL AND zero_fill, 0, num_value) AS number,
           if(s.ts IS NULL AND zero_fill, '0', state_value) AS state
    FROM grid g LEFT JOIN samples s
      ON s.code = g.code AND s.log_day = g.log_day AND s.signal_name = g.signal_name
     AND g.ts >= s.ts AND g.ts < coalesce(until, 'infinity')
)
SELECT run_id, code, ts,
       max(number) FILTER (signal_name = 'current_amp') AS current_amp,
       max(number) FILTER (signal_name = 'amp_sum') AS amp_sum,
       max(state) FILTER (signal_name = 'valve') AS valve,
       max(number) FILTER (signal_name = 'temp1') AS temp1,
       max(number) FILTER (signal_name = 'temp2') AS temp2,
       max(number) FILTER (signal_name = 'cw_cv') AS cw_cv,
       max(state) FILTER (signal_name = 'level_l') AS level_l,
       max(state) FILTER (signal_name = 'level_ll') AS level_ll,
       max(number) FILTER (signal_name = 'dp_level') AS dp_level,
       list_sort(list_distinct(list(signal_name))) AS present,
       log_day, epoch(ts)::BIGINT AS pos
FROM held
GROUP BY run_id, code, log_day, ts
