-- uses: scored_payments
WITH ranked AS (
    SELECT *, floor(transaction_day / 7)::BIGINT AS time_bucket,
           sum(1 - isfraud) OVER (PARTITION BY time_bucket ORDER BY score)
               - sum(1 - isfraud) OVER (PARTITION BY time_bucket, score) / 2 AS beaten,
           avg(isfraud) OVER (PARTITION BY time_bucket ORDER BY score DESC) AS share_above
    FROM scored_payments WHERE transaction_day IS NOT NULL)
SELECT time_bucket, count(*) AS n_transactions, count(*) FILTER (predicted_fraud = 1) AS n_flagged,
       avg(fraud_probability) AS mean_probability,
       count(isfraud) AS n_labelled, count(*) FILTER (isfraud = 1) AS n_fraud,
       avg(beaten) FILTER (isfraud = 1) / nullif(n_labelled - n_fraud, 0) AS roc_auc,
       if(n_fraud < n_labelled, avg(share_above) FILTER (isfraud = 1), NULL) AS pr_auc
FROM ranked
GROUP BY time_bucket
