-- Each run's validation scores, numbered from 1.
-- uses: holding_values
SELECT run_id, epoch, value, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS turn,
       count(*) OVER (PARTITION BY run_id) AS n_turns
FROM holding_values
WHERE metric = 'val_pr_auc'
