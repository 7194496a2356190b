-- uses: clean_transactions
SELECT card1, floor(transaction_day / 7)::BIGINT AS time_bucket, count(*) AS n_transactions,
       count(*) FILTER (isfraud = 1) AS n_fraud, sum(coalesce(transactionamt, 0)) AS total_amount,
       max(transactiondt) - min(transactiondt) AS span_seconds, count(*) > 50 AS is_hub
FROM clean_transactions
WHERE card1 IS NOT NULL AND transactiondt IS NOT NULL
GROUP BY card1, time_bucket
HAVING n_transactions >= 2
