-- uses: clean_transactions
SELECT count(*) AS n_fraud FROM clean_transactions WHERE isfraud = 1
