-- The graph network's prepared inputs, one row per payment and kept feature.
-- uses: numeric_cells, category_cells, train_moments, split_train_val_test
WITH named AS (SELECT transactionid, feature, coalesce(category, 'missing') AS category FROM category_cells),
     codes AS (
         SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code
         FROM named JOIN split_train_val_test USING (transactionid)
         WHERE split = 'train'
         GROUP BY feature, category)
SELECT transactionid, feature, (coalesce(value, median) - mean) / scale AS value
FROM numeric_cells JOIN train_moments USING (feature)
UNION ALL
SELECT transactionid, feature, coalesce(code, -1) FROM named LEFT JOIN codes USING (feature, category)
