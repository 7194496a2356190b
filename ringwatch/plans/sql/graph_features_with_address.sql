-- uses: link_keys, entity_values
WITH RECURSIVE
     members AS (SELECT * FROM entity_values WHERE entity != 'p_emaildomain' AND group_size BETWEEN 2 AND 50),
     links AS (
         SELECT DISTINCT a.transactionid, b.transactionid AS neighbor
         FROM members a JOIN members b USING (entity, entity_value, time_bucket)
         WHERE a.transactionid != b.transactionid),
     reached(transactionid, origin) AS (
         SELECT transactionid, transactionid FROM link_keys
         WHERE transactionid NOT IN (SELECT transactionid FROM links WHERE neighbor < transactionid)
         UNION
         SELECT neighbor, origin FROM reached JOIN links USING (transactionid) WHERE origin < neighbor),
     components AS (SELECT transactionid, min(origin) AS component FROM reached GROUP BY ALL),
     degrees AS (SELECT transactionid, count(*) AS n FROM links GROUP BY ALL),
     triangles AS (
         SELECT a.transactionid, count(*) AS n
         FROM links a JOIN links b ON a.transactionid = b.transactionid AND a.neighbor < b.neighbor
         JOIN links c ON c.transactionid = a.neighbor AND c.neighbor = b.neighbor
         GROUP BY ALL)
SELECT transactionid,
       coalesce(degrees.n, 0) AS degree,
       coalesce(triangles.n, 0) AS n_triangles,
       coalesce(triangles.n / (degrees.n * (degrees.n - 1) / 2), 0) AS clustering_coeff,
       count(*) OVER (PARTITION BY component) AS component_size
FROM components LEFT JOIN degrees USING (transactionid) LEFT JOIN triangles USING (transactionid)
