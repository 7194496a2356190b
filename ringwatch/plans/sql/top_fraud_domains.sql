-- uses: clean_transactions
SELECT p_emaildomain, row_number() OVER (ORDER BY count(*) DESC, p_emaildomain)::INT AS position, count(*) AS n_fraud
FROM clean_transactions
WHERE isfraud = 1
GROUP BY p_emaildomain
QUALIFY position <= 5
