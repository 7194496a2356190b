-- Every logged point once; `value` is null for NaN. Parquet statistics leave NaN out, and DuckDB would trust them,
-- so the value is taken through text.
SELECT *, nullif(metric_value, 'nan'::DOUBLE) AS value
FROM (SELECT DISTINCT * REPLACE (metric_value::VARCHAR::DOUBLE AS metric_value) FROM run_metrics)
