SELECT code, tag_id, tick AS ts, s.ts AS sample_ts, num_value
FROM (SELECT *, unnest(generate_series(date_trunc('second', ts), coalesce(until, ts),
                                       INTERVAL 1 SECOND)) AS tick
      FROM ${held_samples} WHERE signal_name = 'dp_level') s
WHERE tick >= s.ts AND tick IS DISTINCT FROM until
