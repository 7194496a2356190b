-- uses: clean_transactions, clean_identity
SELECT transactionid, card1,
       nullif(devicetype || '_' || deviceinfo, '_') AS device_key,
       floor(transaction_day / 7)::BIGINT AS time_bucket
FROM clean_transactions LEFT JOIN clean_identity USING (transactionid)
