-- uses: evaluated_runs
SELECT n.run_id, n.experiment, b.run_id AS baseline_run_id,
       n.auc - b.auc AS auc_delta, n.pr_auc - b.pr_auc AS pr_auc_delta
FROM evaluated_runs n
LEFT JOIN evaluated_runs b
       ON b.experiment = n.experiment AND b.run_name = 'rf_with_graph_features' AND b.start_time <= n.start_time
WHERE n.stage = '4-gnn'
QUALIFY row_number() OVER (PARTITION BY n.run_id ORDER BY b.start_time DESC, b.run_id) = 1
