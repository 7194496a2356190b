-- uses: clean_transactions
SELECT transactionid, transaction_day, transactionamt, productcd, card1, p_emaildomain,
       row_number() OVER (ORDER BY transactiondt DESC NULLS LAST, transactionid DESC)::INT AS position
FROM clean_transactions
WHERE isfraud = 1
QUALIFY position <= 10
