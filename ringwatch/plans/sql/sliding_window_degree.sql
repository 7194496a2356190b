-- uses: clean_transactions, link_keys
WITH timed AS (SELECT k.*, transactiondt FROM link_keys k JOIN clean_transactions USING (transactionid)),
     pairs AS (
         SELECT a.transactionid, b.transactionid AS other, 'card' AS kind, a.transactiondt - b.transactiondt AS gap
         FROM timed a JOIN timed b USING (card1)
         UNION ALL
         SELECT a.transactionid, b.transactionid, 'device', a.transactiondt - b.transactiondt
         FROM timed a JOIN timed b USING (device_key))
SELECT transactionid,
       count(*) FILTER (kind = 'card') AS card_neighbors,
       count(*) FILTER (kind = 'device') AS device_neighbors,
       count(DISTINCT other) AS degree
FROM timed
LEFT JOIN (SELECT * FROM pairs WHERE other != transactionid AND abs(gap) <= 604800) USING (transactionid)
GROUP BY transactionid
