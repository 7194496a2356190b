-- The core columns, split and score of every payment; `score` is rounded for comparisons.
-- uses: clean_transactions, split_train_test, forest_scores
SELECT *, round(fraud_probability, 9) AS score
FROM clean_transactions JOIN forest_scores USING (transactionid) LEFT JOIN split_train_test USING (transactionid)
