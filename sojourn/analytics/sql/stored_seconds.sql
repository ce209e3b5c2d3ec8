-- Every second that a rule's stored intervals cover in a run, once.
SELECT DISTINCT run_id, rule_id, unnest(generate_series(start_time, end_time, INTERVAL 1 SECOND)) AS ts
FROM stored_intervals
