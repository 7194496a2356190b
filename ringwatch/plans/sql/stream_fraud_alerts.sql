-- uses: scored_payments
SELECT transactionid, card1, transactionamt, fraud_probability FROM scored_payments WHERE predicted_fraud = 1
