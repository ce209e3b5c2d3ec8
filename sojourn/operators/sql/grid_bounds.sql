SELECT code, log_day, count(*) AS tag_count,
       date_trunc('second', min(first_ts)) AS grid_start,
       date_trunc('second', min(last_ts)) AS grid_end,
       date_trunc('second', max(last_ts)) AS latest_end,
       first(tag_id ORDER BY last_ts, tag_id) AS limiting_tag
FROM (SELECT code, log_day, tag_id, min(ts) AS first_ts, max(ts) AS last_ts
      FROM ${clean_readings} GROUP BY ALL)
GROUP BY code, log_day
