-- uses: clean_transactions, split_train_val_test, network_cells, feature_candidates
SELECT transactionid, split, isfraud, features
FROM (SELECT transactionid, list(value ORDER BY slot) AS features
      FROM network_cells JOIN feature_candidates USING (feature) GROUP BY transactionid)
JOIN clean_transactions USING (transactionid) JOIN split_train_val_test USING (transactionid)
