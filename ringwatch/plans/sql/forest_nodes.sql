-- One row per node of the deployed forest.
SELECT tree_id, unnest(range(len(left_child))) AS node,
       unnest(left_child) AS left_child, unnest(right_child) AS right_child,
       unnest(split_feature) AS feature, unnest(split_threshold) AS threshold,
       unnest(legit_weight) AS legit, unnest(fraud_weight) AS fraud
FROM saved_forest
