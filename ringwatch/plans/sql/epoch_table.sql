-- uses: holding_values
SELECT run_id, epoch,
       max(value) FILTER (metric = 'train_loss') AS train_loss, max(value) FILTER (metric = 'val_auc') AS val_auc,
       max(value) FILTER (metric = 'val_pr_auc') AS val_pr_auc, max(value) FILTER (metric = 'lr') AS lr
FROM holding_values
WHERE metric IN ('train_loss', 'val_auc', 'val_pr_auc', 'lr')
GROUP BY run_id, epoch
