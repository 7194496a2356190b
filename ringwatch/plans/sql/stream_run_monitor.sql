-- uses: best_checkpoints
SELECT run_id, last_step, last_logged_at, n_points, best_epoch, best_val_pr_auc
FROM (SELECT run_id, max(step) AS last_step, max(logged_at) AS last_logged_at, count(*) AS n_points
      FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id)
LEFT JOIN best_checkpoints USING (run_id)
