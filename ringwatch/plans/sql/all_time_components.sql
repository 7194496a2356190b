-- uses: clean_transactions, entity_values
WITH RECURSIVE
     members AS (
         SELECT * FROM entity_values
         WHERE entity IN ('card1', 'device_key') AND entity_value IS NOT NULL
         QUALIFY count(*) OVER (PARTITION BY entity, entity_value) BETWEEN 2 AND 50),
     links AS (
         SELECT a.transactionid, b.transactionid AS neighbor FROM members a JOIN members b USING (entity, entity_value)),
     labels(transactionid, label) USING KEY (transactionid) AS (
         SELECT transactionid, transactionid FROM clean_transactions
         UNION ALL
         SELECT neighbor, min(offer.label)
         FROM labels offer JOIN links USING (transactionid) JOIN recurring.labels held ON held.transactionid = neighbor
         WHERE offer.label < held.label
         GROUP BY neighbor)
SELECT transactionid, label AS first_transactionid,
       count(*) OVER component AS component_size,
       max(transaction_day) OVER component - min(transaction_day) OVER component AS span_days,
       count(*) FILTER (isfraud = 1) OVER component AS n_fraud
FROM labels JOIN clean_transactions USING (transactionid)
WINDOW component AS (PARTITION BY label)
