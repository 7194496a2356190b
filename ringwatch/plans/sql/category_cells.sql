-- One row per payment and categorical feature, nulls included.
-- uses: clean_transactions, clean_identity
SELECT transactionid, feature, category
FROM (SELECT * FROM clean_transactions LEFT JOIN clean_identity USING (transactionid))
UNPIVOT INCLUDE NULLS (category FOR feature IN (productcd, card4, card6, devicetype, p_emaildomain, r_emaildomain))
