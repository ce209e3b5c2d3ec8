SELECT code, log_day, tag_id, ts, signal_name,
       CASE WHEN signal_name NOT IN ('valve', 'level_l', 'level_ll') THEN number END AS num_value,
       CASE WHEN signal_name = 'valve' AND raw_value = 'OPEN' THEN 'ON'
            WHEN signal_name = 'valve' AND raw_value = 'CLOSE' THEN 'OFF'
            WHEN signal_name IN ('valve', 'level_l', 'level_ll') THEN nullif(raw_value, '')
       END AS state_value
FROM ${dedupe_readings}
JOIN ${resolve_tag_catalog} USING (tag_id)
LEFT JOIN ${logged_numbers} USING (raw_value)
WHERE status = 'kept'
