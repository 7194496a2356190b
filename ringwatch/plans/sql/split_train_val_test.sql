-- uses: clean_transactions, split_train_test
SELECT transactionid,
       if(split = 'train' AND position >= 7 * count(position) OVER () // 10, 'val', split) AS split
FROM clean_transactions LEFT JOIN split_train_test USING (transactionid)
