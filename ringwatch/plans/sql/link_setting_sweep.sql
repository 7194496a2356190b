-- uses: entity_values
WITH windowed AS (
         SELECT *, unnest([1, 3, 7, 14, 30]) AS window_days FROM entity_values WHERE entity IN ('card1', 'device_key')),
     sized AS (
         SELECT *, floor(transaction_day / window_days) AS bucket,
                count(entity_value || bucket) OVER (PARTITION BY entity, entity_value, window_days, bucket) AS size
         FROM windowed),
     degrees AS (
         SELECT *, if(size BETWEEN 2 AND max_group_size, size - 1, 0) AS degree
         FROM (SELECT *, unnest([10, 20, 50, 100, 200]) AS max_group_size FROM sized))
SELECT entity, window_days, max_group_size,
       count(DISTINCT (entity_value, bucket)) FILTER (degree > 0) AS n_groups,
       (sum(degree) // 2)::BIGINT AS n_pairs,
       avg(degree) FILTER (isfraud = 1) AS fraud_avg_degree,
       avg(degree) FILTER (isfraud = 0) AS legit_avg_degree,
       fraud_avg_degree / nullif(legit_avg_degree, 0) AS ratio
FROM degrees
GROUP BY entity, window_days, max_group_size
