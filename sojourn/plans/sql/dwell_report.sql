WITH intervals AS ${dwell_intervals}
SELECT * EXCLUDE (interval_count) FROM ${interval_totals}
