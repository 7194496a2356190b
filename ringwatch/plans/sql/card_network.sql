-- uses: clean_transactions, entity_values
WITH RECURSIVE
     cards AS (SELECT card1, bool_or(isfraud = 1) AS has_fraud FROM clean_transactions WHERE card1 NOTNULL GROUP BY ALL),
     members AS (
         SELECT entity_value, time_bucket, card1 FROM entity_values JOIN clean_transactions USING (transactionid)
         WHERE entity = 'device_key' AND group_size BETWEEN 2 AND 50),
     links AS MATERIALIZED (
         SELECT DISTINCT a.card1, b.card1 AS other
         FROM members a JOIN members b USING (entity_value, time_bucket) WHERE a.card1 != b.card1),
     reached(card1, origin) AS (
         SELECT card1, card1 FROM cards
         UNION
         SELECT other, origin FROM reached JOIN links USING (card1) WHERE origin < other),
     components AS (SELECT card1, min(origin) AS first_card FROM reached GROUP BY ALL),
     degrees AS (
         SELECT links.card1, count(*) AS n, count(*) FILTER (has_fraud) AS n_fraud
         FROM links JOIN cards ON cards.card1 = other GROUP BY ALL),
     triangles AS (
         SELECT a.card1, count(*) AS n
         FROM links a JOIN links b USING (card1) JOIN links c ON c.card1 = a.other AND c.other = b.other
         WHERE a.other < b.other GROUP BY ALL)
SELECT card1,
       coalesce(degrees.n, 0) AS degree,
       coalesce(triangles.n, 0) AS n_triangles,
       coalesce(triangles.n / (degrees.n * (degrees.n - 1) / 2), 0) AS clustering_coeff,
       first_card,
       count(*) OVER (PARTITION BY first_card) AS component_size,
       coalesce(n_fraud, 0) AS n_fraud_neighbors
FROM components LEFT JOIN degrees USING (card1) LEFT JOIN triangles USING (card1)
