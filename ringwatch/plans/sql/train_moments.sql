-- uses: numeric_cells, split_train_val_test
WITH train AS (SELECT * FROM numeric_cells JOIN split_train_val_test USING (transactionid) WHERE split = 'train'),
     medians AS (SELECT feature, median(value) AS median FROM train WHERE value IS NOT NULL GROUP BY feature)
SELECT feature, median, favg(coalesce(value, median)) AS mean,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value - median, 0))) AS scale
FROM train JOIN medians USING (feature)
GROUP BY feature, median
