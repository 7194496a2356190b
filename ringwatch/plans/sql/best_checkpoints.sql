-- uses: epoch_table
SELECT run_id, epoch AS best_epoch, val_pr_auc AS best_val_pr_auc, val_auc, train_loss,
       max(epoch) OVER (PARTITION BY run_id) AS last_epoch
FROM epoch_table
QUALIFY val_pr_auc IS NOT NULL
    AND row_number() OVER (PARTITION BY run_id ORDER BY val_pr_auc DESC NULLS LAST, epoch) = 1
