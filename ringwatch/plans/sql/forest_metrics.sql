-- uses: scored_payments
WITH ranked AS (
    SELECT isfraud,
           sum(1 - isfraud) OVER (ORDER BY score) - sum(1 - isfraud) OVER (PARTITION BY score) / 2 AS beaten,
           avg(isfraud) OVER (ORDER BY score DESC) AS share_above
    FROM scored_payments WHERE split = 'test')
SELECT count(*) AS n_rows, count(*) FILTER (isfraud = 1) AS n_fraud,
       avg(beaten) FILTER (isfraud = 1) / nullif(n_rows - n_fraud, 0) AS roc_auc,
       if(n_fraud < n_rows, avg(share_above) FILTER (isfraud = 1), NULL) AS pr_auc
FROM ranked
