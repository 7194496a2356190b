-- uses: clean_transactions, forest_cells, forest_nodes
WITH RECURSIVE
     inputs AS MATERIALIZED (SELECT * FROM forest_cells SEMI JOIN forest_nodes USING (feature)),
     walk(transactionid, tree_id, node) AS (
         SELECT transactionid, unnest((SELECT list(tree_id) FROM saved_forest)), 0 FROM clean_transactions
         UNION ALL
         SELECT transactionid, tree_id, if(coalesce(value, 0) <= threshold, left_child, right_child)
         FROM walk JOIN forest_nodes USING (tree_id, node) LEFT JOIN inputs USING (transactionid, feature)
         WHERE left_child != -1)
SELECT transactionid, avg(fraud / (legit + fraud)) AS fraud_probability,
       (fraud_probability >= 0.5)::INT AS predicted_fraud
FROM walk JOIN forest_nodes USING (tree_id, node)
WHERE left_child = -1
GROUP BY transactionid
