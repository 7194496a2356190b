SELECT DISTINCT
       transactionid, isfraud, transactiondt, transactionamt, productcd,
       card1, card2::BIGINT AS card2, card3::BIGINT AS card3, card4, card5::BIGINT AS card5, card6,
       addr1::BIGINT AS addr1, addr2::BIGINT AS addr2, dist1, dist2,
       lower(coalesce(p_emaildomain, 'unknown')) AS p_emaildomain,
       lower(coalesce(r_emaildomain, 'unknown')) AS r_emaildomain,
       floor(transactiondt / 86400)::BIGINT AS transaction_day
FROM raw_transactions
WHERE len(list_filter([card2, card3, card5, addr1, addr2], lambda code: code != floor(code))) = 0
