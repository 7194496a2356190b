SELECT experiment, run_name, run_id, run_status, start_time,
       count(*) OVER (PARTITION BY experiment, run_name) AS n_runs
FROM experiment_runs
WHERE run_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY start_time DESC, run_id) = 1
