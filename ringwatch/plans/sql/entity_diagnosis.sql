-- uses: entity_values
SELECT entity,
       count(DISTINCT (entity_value, time_bucket)) FILTER (degree > 0) AS n_groups,
       avg(degree) FILTER (isfraud = 1) AS fraud_avg_degree,
       avg(degree) FILTER (isfraud = 0) AS legit_avg_degree,
       fraud_avg_degree / nullif(legit_avg_degree, 0) AS ratio,
       100 * avg((degree = 0)::INT) AS pct_isolated,
       avg(coalesce(isfraud, 0)) AS fraud_rate
FROM (SELECT *, if(group_size BETWEEN 2 AND 50, group_size - 1, 0) AS degree FROM entity_values)
GROUP BY entity
