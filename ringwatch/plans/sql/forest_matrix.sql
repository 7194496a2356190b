-- uses: clean_transactions, split_train_test, forest_cells, feature_candidates
SELECT transactionid, split, isfraud, features
FROM (SELECT transactionid, list(value ORDER BY slot) AS features
      FROM forest_cells JOIN feature_candidates USING (feature) GROUP BY transactionid)
JOIN clean_transactions USING (transactionid) LEFT JOIN split_train_test USING (transactionid)
