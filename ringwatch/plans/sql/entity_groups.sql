-- uses: entity_values
SELECT entity, entity_value, time_bucket, group_size, list(transactionid ORDER BY transactionid) AS members
FROM entity_values
WHERE entity IN ('card1', 'device_key') AND group_size BETWEEN 2 AND 50
GROUP BY ALL
