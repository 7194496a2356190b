-- uses: validation_turns
WITH RECURSIVE replay(run_id, turn, epoch, improved, best, counter, rate) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::BIGINT, false, NULL::DOUBLE, 0, 0.01::DOUBLE FROM validation_turns
    UNION ALL
    SELECT t.run_id, t.turn, t.epoch,
           value IS NOT NULL AND (best IS NULL OR value > best * 1.0001::DOUBLE) AS improves,
           if(improves, value, best),
           if(improves OR counter = 1, 0, 1),
           if(NOT improves AND counter = 1 AND rate / 2 > 1e-8, rate / 2, rate)
    FROM replay r JOIN validation_turns t ON t.run_id = r.run_id AND t.turn = r.turn + 1)
SELECT run_id, epoch, improved, rate AS replayed_lr FROM replay WHERE turn > 0
