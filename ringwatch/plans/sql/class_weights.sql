-- uses: clean_transactions, split_train_test, split_train_val_test
WITH counts AS (
    SELECT 'forest' AS model, count(*) FILTER (isfraud = 0) AS legit, count(*) FILTER (isfraud = 1) AS fraud
    FROM clean_transactions JOIN split_train_test USING (transactionid) WHERE split = 'train'
    UNION ALL
    SELECT 'network', count(*) FILTER (isfraud = 0), count(*) FILTER (isfraud = 1)
    FROM clean_transactions JOIN split_train_val_test USING (transactionid) WHERE split = 'train')
SELECT model, isfraud, n_rows, legit / greatest(fraud, 1) AS raw_ratio,
       CASE WHEN model = 'forest' THEN (legit + fraud) / nullif(2 * n_rows, 0)
            WHEN isfraud = 1 THEN sqrt(raw_ratio)
            ELSE 1 END AS weight
FROM (SELECT *, unnest([0, 1]) AS isfraud, unnest([legit, fraud]) AS n_rows FROM counts)
