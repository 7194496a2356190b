-- uses: category_cells, split_train_test
SELECT feature, category,
       if(n_train > 0, row_number() OVER (PARTITION BY feature, n_train > 0 ORDER BY category) - 1, -1)::INT AS code,
       n_train, n_rows
FROM (SELECT feature, coalesce(category, 'nan') AS category,
             count(*) FILTER (split = 'train') AS n_train, count(*) AS n_rows
      FROM category_cells LEFT JOIN split_train_test USING (transactionid)
      GROUP BY ALL)
