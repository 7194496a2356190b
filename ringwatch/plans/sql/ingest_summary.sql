-- uses: clean_transactions, clean_identity
SELECT (SELECT count(*) FROM raw_transactions) AS n_raw_transactions,
       (SELECT count(*) FROM raw_identity) AS n_raw_identity,
       count(*) AS n_transactions,
       (SELECT count(*) FROM clean_identity) AS n_identity,
       count(devicetype) AS n_with_identity,
       count(isfraud) AS n_labelled,
       count(*) FILTER (isfraud = 1) AS n_fraud,
       avg(isfraud) AS fraud_rate
FROM clean_transactions LEFT JOIN clean_identity USING (transactionid)
