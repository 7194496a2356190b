-- uses: clean_transactions
SELECT transactionid,
       row_number() OVER (ORDER BY transactiondt NULLS LAST, transactionid) - 1 AS position,
       if(position < 8 * count(*) OVER () // 10, 'train', 'test') AS split
FROM clean_transactions
WHERE isfraud IS NOT NULL
