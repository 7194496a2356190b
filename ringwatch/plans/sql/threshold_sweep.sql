-- uses: scored_payments
WITH decisions AS (
    SELECT threshold_pct::INT AS threshold_pct, isfraud, transactionamt,
           fraud_probability >= threshold_pct / 100 AS flagged
    FROM range(101) thresholds(threshold_pct) LEFT JOIN scored_payments ON split = 'test')
SELECT threshold_pct,
       count(*) FILTER (flagged AND isfraud = 1) AS true_positives,
       count(*) FILTER (flagged AND isfraud = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND isfraud = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND isfraud = 0) AS true_negatives,
       avg(isfraud) FILTER (flagged) AS precision,
       avg(flagged::INT) FILTER (isfraud = 1) AS recall,
       coalesce(sum(transactionamt) FILTER (flagged AND isfraud = 1), 0) AS caught_amount
FROM decisions
GROUP BY threshold_pct
