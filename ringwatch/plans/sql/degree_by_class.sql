-- uses: clean_transactions, graph_features
SELECT isfraud, count(*) AS n_transactions, count(*) FILTER (degree = 0) AS n_isolated,
       avg(degree) AS avg_degree, max(degree) AS max_degree
FROM clean_transactions JOIN graph_features USING (transactionid)
WHERE isfraud IS NOT NULL
GROUP BY isfraud
