-- uses: clean_transactions, link_keys, graph_features
SELECT component_id AS ring_id, time_bucket,
       count(*) AS n_transactions,
       count(*) FILTER (isfraud = 1) AS n_fraud,
       n_fraud / n_transactions AS fraud_share,
       count(DISTINCT k.card1) AS n_cards,
       count(DISTINCT device_key) AS n_devices,
       sum(coalesce(transactionamt, 0)) FILTER (isfraud = 1) AS fraud_amount
FROM clean_transactions JOIN link_keys k USING (transactionid) JOIN graph_features USING (transactionid)
GROUP BY component_id, time_bucket
HAVING n_fraud >= 2
