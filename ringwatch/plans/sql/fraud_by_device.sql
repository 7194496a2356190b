-- uses: clean_transactions, clean_identity
SELECT devicetype, deviceinfo, count(*) AS n_transactions, count(*) FILTER (isfraud = 1) AS n_fraud,
       count(DISTINCT card1) AS n_cards, n_fraud / nullif(count(isfraud), 0) AS fraud_rate,
       coalesce(sum(transactionamt) FILTER (isfraud = 1), 0) AS fraud_amount
FROM clean_transactions JOIN clean_identity USING (transactionid)
GROUP BY devicetype, deviceinfo
