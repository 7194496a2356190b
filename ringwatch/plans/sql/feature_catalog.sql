-- uses: feature_candidates, numeric_cells, category_cells, split_train_test
WITH filled AS (
    SELECT feature, count(*) AS n
    FROM (SELECT transactionid, feature FROM numeric_cells WHERE value IS NOT NULL
          UNION ALL
          SELECT transactionid, feature FROM category_cells WHERE category IS NOT NULL)
    JOIN split_train_test USING (transactionid)
    WHERE split = 'train'
    GROUP BY feature)
SELECT feature, kind, feature IN ('degree', 'clustering_coeff', 'component_size') AS is_graph_feature,
       coalesce(n, 0) AS n_train_filled,
       kind = 'categorical' OR n IS NOT NULL AS kept,
       if(kept, row_number() OVER (PARTITION BY kept ORDER BY slot) - 1, NULL)::INT AS position
FROM feature_candidates LEFT JOIN filled USING (feature)
