-- uses: feature_candidates, numeric_cells, split_train_test
SELECT feature,
       avg((value IS NULL)::INT) FILTER (split = 'train') AS train_null_share,
       avg((value IS NULL)::INT) FILTER (split = 'test') AS test_null_share,
       avg(value) FILTER (split = 'train') AS train_mean,
       avg(value) FILTER (split = 'test') AS test_mean,
       CASE WHEN count(DISTINCT value) FILTER (split = 'train') > 1
            THEN (test_mean - train_mean) / stddev_pop(value - lowest) FILTER (split = 'train') END AS shift
FROM feature_candidates
LEFT JOIN (SELECT *, min(value) OVER (PARTITION BY feature) AS lowest
           FROM numeric_cells JOIN split_train_test USING (transactionid)) USING (feature)
WHERE kind = 'numeric'
GROUP BY feature
