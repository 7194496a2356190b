-- uses: distinct_points, latest_runs
SELECT row_number() OVER (ORDER BY metric, step, logged_at, metric_value) AS position, step AS epoch, metric,
       round_even(value, 6) AS value
FROM distinct_points JOIN latest_runs USING (run_id)
WHERE experiment = 'fraud-detection' AND run_name = 'gnn_v2_tuned'
  AND metric IN ('train_loss', 'val_auc', 'val_pr_auc')
