-- uses: clean_transactions
SELECT transactionid, card1, addr1, p_emaildomain, transaction_day, transactionamt, isfraud, n_recent_frauds
FROM clean_transactions
JOIN (SELECT card1, count(*) AS n_recent_frauds
      FROM clean_transactions
      WHERE isfraud = 1 AND transaction_day > (SELECT max(transaction_day) FROM clean_transactions) - 30
      GROUP BY card1) USING (card1)
