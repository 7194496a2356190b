-- The device record of each id whose rows agree, with all of its feature columns.
SELECT * REPLACE (coalesce(devicetype, 'unknown') AS devicetype, coalesce(deviceinfo, 'unknown') AS deviceinfo)
FROM (SELECT DISTINCT * FROM raw_identity)
QUALIFY count(*) OVER (PARTITION BY transactionid) = 1
