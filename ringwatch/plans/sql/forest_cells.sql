-- The forest's prepared inputs, one row per payment and kept feature.
-- uses: numeric_cells, category_cells, train_medians, category_codes
SELECT transactionid, feature, coalesce(value, median) AS value FROM numeric_cells JOIN train_medians USING (feature)
UNION ALL
SELECT transactionid, c.feature, code
FROM category_cells c JOIN category_codes k ON k.feature = c.feature AND k.category = coalesce(c.category, 'nan')
