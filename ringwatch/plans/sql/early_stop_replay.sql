-- uses: validation_turns
WITH RECURSIVE replay(run_id, turn, n_turns, epoch, best, best_epoch, counter) AS (
    SELECT DISTINCT run_id, 0::BIGINT, n_turns, NULL::BIGINT, -1::DOUBLE, NULL::BIGINT, 0 FROM validation_turns
    UNION ALL
    SELECT t.run_id, t.turn, t.n_turns, t.epoch,
           if(value > best, value, best), if(value > best, t.epoch, best_epoch), if(value > best, 0, counter + 1)
    FROM replay r JOIN validation_turns t ON t.run_id = r.run_id AND t.turn = r.turn + 1
    WHERE counter < 3)
SELECT run_id, counter = 3 AS stopped_early, epoch AS stopped_epoch, best_epoch,
       if(best_epoch IS NULL, NULL, best) AS best_val_pr_auc, n_turns - turn AS epochs_saved
FROM replay
WHERE counter = 3 OR turn = n_turns
