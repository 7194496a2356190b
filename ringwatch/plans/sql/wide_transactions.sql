-- Every payment once, cleaned, with all of its feature columns.
SELECT * REPLACE (
           TRY_CAST(card2 AS BIGINT) AS card2, TRY_CAST(card3 AS BIGINT) AS card3, TRY_CAST(card5 AS BIGINT) AS card5,
           TRY_CAST(addr1 AS BIGINT) AS addr1, TRY_CAST(addr2 AS BIGINT) AS addr2,
           lower(coalesce(p_emaildomain, 'unknown')) AS p_emaildomain,
           lower(coalesce(r_emaildomain, 'unknown')) AS r_emaildomain),
       floor(transactiondt / 86400)::BIGINT AS transaction_day
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE len(list_filter([card2, card3, card5, addr1, addr2], lambda code: code != floor(code))) = 0
