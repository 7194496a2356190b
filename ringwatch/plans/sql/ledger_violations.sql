WITH payments AS (SELECT transactionid, count(*) AS n_rows FROM raw_transactions GROUP BY ALL),
     devices AS (SELECT transactionid, count(*) AS n_rows FROM raw_identity GROUP BY ALL),
     versions AS (SELECT transactionid, count(*) AS n FROM (SELECT DISTINCT * FROM raw_identity) GROUP BY ALL)
SELECT 'raw_transactions' AS source, transactionid, 'repeated' AS problem, n_rows FROM payments WHERE n_rows > 1
UNION ALL
SELECT 'raw_transactions', transactionid, 'fractional_code', n_rows FROM payments
WHERE transactionid IN (SELECT transactionid FROM raw_transactions
                        WHERE card2 % 1 != 0 OR card3 % 1 != 0 OR card5 % 1 != 0 OR addr1 % 1 != 0 OR addr2 % 1 != 0)
UNION ALL
SELECT 'raw_identity', transactionid, 'repeated', n_rows FROM devices JOIN versions USING (transactionid)
WHERE n < n_rows
UNION ALL
SELECT 'raw_identity', transactionid, 'conflict', n_rows FROM devices JOIN versions USING (transactionid)
WHERE n > 1
UNION ALL
SELECT 'raw_identity', transactionid, 'orphan', n_rows FROM devices ANTI JOIN payments USING (transactionid)
