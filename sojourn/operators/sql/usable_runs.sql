SELECT * FROM ${load_runs} WHERE status = 'usable'
