-- One row per payment and candidate entity, with the size of its group in its week; 0 without a group.
-- uses: clean_transactions, link_keys
SELECT *,
       CASE WHEN entity_value IS NULL OR time_bucket IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY entity, entity_value, time_bucket) END AS group_size
FROM (SELECT transactionid, isfraud, transaction_day, time_bucket,
             unnest(['card1', 'device_key', 'addr1', 'p_emaildomain']) AS entity,
             unnest([k.card1::VARCHAR, device_key, addr1::VARCHAR, p_emaildomain]) AS entity_value
      FROM link_keys k JOIN clean_transactions USING (transactionid))
