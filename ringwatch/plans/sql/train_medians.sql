-- uses: numeric_cells, split_train_test
SELECT feature, count(value) AS n_filled, count(*) - count(value) AS n_missing, median(value) AS median
FROM numeric_cells JOIN split_train_test USING (transactionid)
WHERE split = 'train'
GROUP BY feature
HAVING n_filled > 0
