-- uses: clean_transactions, wide_transactions, wide_identity
SELECT *
FROM clean_transactions
JOIN (SELECT transactionid, devicetype, deviceinfo,
             list_count([UNPACK(COLUMNS('^([cdmv]|id_)[0-9]+$')::VARCHAR)])::INT AS n_wide_filled
      FROM wide_transactions LEFT JOIN wide_identity USING (transactionid)) USING (transactionid)
