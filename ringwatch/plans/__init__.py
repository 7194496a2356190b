"""Predefined queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that run a full job write to a new
warehouse under ``spark.checkpoint.dir`` and return the output read back from it.
"""
