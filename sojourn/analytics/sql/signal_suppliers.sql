SELECT code, log_day, wanted AS signal_name, max(tag_id) FILTER (s.signal_name = wanted) AS tag_id
FROM (SELECT DISTINCT code, log_day, tag_id, signal_name FROM ${clean_readings}) s,
     unnest(['current_amp', 'amp_sum', 'valve', 'temp1', 'temp2', 'cw_cv',
             'level_l', 'level_ll', 'dp_level']) signals(wanted)
GROUP BY code, log_day, wanted
