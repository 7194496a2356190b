-- uses: scored_payments
SELECT transactionid, row_number() OVER (ORDER BY score DESC, transactionid)::INT AS case_rank,
       fraud_probability, isfraud
FROM scored_payments
WHERE split = 'test' AND isfraud = (SELECT max(isfraud) FROM scored_payments WHERE split = 'test')
QUALIFY case_rank <= 3
