-- uses: recent_risky_transactions, clean_transactions, link_keys, entity_values
WITH payments AS (
         SELECT transactionid, entity, entity_value, e.isfraud, transactiondt, transactionamt, device_key
         FROM entity_values e JOIN clean_transactions USING (transactionid) JOIN link_keys USING (transactionid)
         WHERE entity IN ('card1', 'addr1', 'p_emaildomain')),
     cases AS (SELECT * FROM payments SEMI JOIN recent_risky_transactions USING (transactionid))
SELECT c.transactionid, c.entity, c.entity_value,
       count(p.transactionid) AS n_payments,
       count(*) FILTER (p.isfraud = 1) AS n_fraud,
       count(DISTINCT p.device_key) AS n_devices,
       coalesce(sum(p.transactionamt), 0) AS total_amount,
       first(p.transactionid ORDER BY p.transactiondt DESC, p.transactionid DESC) AS previous_transactionid
FROM cases c
LEFT JOIN payments p ON p.entity = c.entity AND p.entity_value = c.entity_value AND p.transactiondt < c.transactiondt
GROUP BY ALL
