-- uses: clean_transactions
SELECT transactionid, transaction_day, transactionamt, productcd, card1, p_emaildomain
FROM clean_transactions
WHERE isfraud = 1 AND transactionamt > 500
  AND transaction_day > (SELECT max(transaction_day) FROM clean_transactions) - 30
