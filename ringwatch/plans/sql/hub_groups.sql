-- uses: entity_values
SELECT entity, entity_value, time_bucket, group_size,
       count(*) FILTER (isfraud = 1) AS n_fraud,
       group_size * (group_size - 1) // 2 AS n_pairs_skipped
FROM entity_values
WHERE entity IN ('card1', 'device_key') AND group_size > 50
GROUP BY entity, entity_value, time_bucket, group_size
