-- The runs that have a final test_auc, with their final test metrics.
-- uses: run_store_load
SELECT *
FROM experiment_runs
JOIN (SELECT run_id, max(final_value) FILTER (metric = 'test_auc') AS auc,
             max(final_value) FILTER (metric = 'test_pr_auc') AS pr_auc
      FROM run_store_load GROUP BY run_id) USING (run_id)
WHERE auc IS NOT NULL
