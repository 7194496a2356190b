-- uses: transactions_scored
SELECT bin, label AS actual_label, count(row_id) AS n_rows,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY label), 0) AS label_share
FROM (SELECT (n // 2)::INT AS bin, (n % 2)::INT AS label FROM range(40) cells(n))
LEFT JOIN transactions_scored ON actual_label = label AND least(floor(fraud_probability * 20), 19) = bin
GROUP BY bin, label
