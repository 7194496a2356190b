"""Parquet file streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from ringwatch import schema
from ringwatch.execution import new_scratch_path

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of the input table ``table``."""
    schema_ddl = schema.to_ddl(schema.INPUT_TABLES[table])
    return (
        spark.readStream.schema(schema_ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay ``df`` as a stream of about ``n_batches`` micro-batches, to backfill a streaming job from history.

    File streams consume whole files, so the rows are first copied unchanged into files sized for the batch count.
    """
    spark = df.sparkSession
    folder = new_scratch_path(df.sparkSession, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        folder
    )
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    files_per_batch = max(1, math.ceil(n_files / n_batches))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
