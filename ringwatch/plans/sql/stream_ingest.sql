-- uses: clean_transactions
SELECT * FROM clean_transactions
