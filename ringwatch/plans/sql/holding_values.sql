-- Per run, metric and step, the value that holds; null for NaN.
-- uses: distinct_points
SELECT run_id, metric, step AS epoch, value
FROM distinct_points
QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, metric_value DESC) = 1
