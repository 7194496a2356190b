-- uses: distinct_points
SELECT run_id, metric, experiment, run_name, stage, len(params)::INT AS n_params,
       count(*) OVER (PARTITION BY run_id, metric) AS n_points,
       step AS final_step, value AS final_value
FROM distinct_points JOIN experiment_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
