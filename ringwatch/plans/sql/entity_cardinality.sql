-- The exact counts that entity_cardinality_approx estimates.
-- uses: entity_values
SELECT entity, period, count(*) AS n_rows, count(DISTINCT entity_value) AS n_distinct
FROM (SELECT *, unnest([time_bucket::VARCHAR, 'all']) AS period FROM entity_values)
WHERE entity_value IS NOT NULL AND period IS NOT NULL
GROUP BY entity, period
