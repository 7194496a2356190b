"""Parquet data layout: Z-order clustering for lookups and bucketing for joins."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringwatch.schema import to_ddl

# A row group is the smallest unit a lookup reads. This many core rows take about 3 MB.
ROWS_PER_GROUP = 131_072
_Z_ORDER_BITS = 63


def z_order_value(keys: Sequence[str]) -> Column:
    """Return the Z-order value of the hashed ``keys``, or the key column itself if there is only one.

    With k keys and G Z-order ranges, a single value of any key spans about ``G ** (1 - 1/k)`` ranges. Hashing avoids
    data-dependent range boundaries, so every append and merge uses the same ordering. Hash bits are uniformly
    distributed, so interleaving only needs a mask that selects every k-th bit of each hash.
    """
    if len(keys) == 1:
        return F.col(keys[0])
    masks = (
        sum(1 << bit for bit in range(_Z_ORDER_BITS - 1 - offset, -1, -len(keys)))
        for offset in range(len(keys))
    )
    masked_hashes = (
        F.xxhash64(key).bitwiseAND(mask) for key, mask in zip(keys, masks, strict=True)
    )
    return reduce(lambda acc, masked_hash: acc.bitwiseOR(masked_hash), masked_hashes)


def clustered_writer(
    rows: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that clusters each row group into a narrow Z-order range, with a Bloom filter for every key.

    An equality filter on any single key can then skip non-matching row groups using their dictionaries or Bloom
    filters. Rows with a hot key can span multiple files, which avoids skew.
    """
    sort_columns = [*partition_by, z_order_value(keys)]
    sorted_df = rows.repartitionByRange(
        *sort_columns, F.xxhash64(*rows.columns)
    ).sortWithinPartitions(*sort_columns)
    options = {f"parquet.bloom.filter.enabled#{key}": True for key in keys}
    options |= {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
    }
    return sorted_df.write.options(**options).partitionBy(*partition_by)


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write bucketed Parquet files to ``path``. Rows that come from a join on ``keys`` are not shuffled again.

    Spark supports bucketing only for catalog tables, so an external table is registered for the write, then dropped.
    """
    table_name = _temp_table_name()
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    rows.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession,
    path: str,
    layout: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read the output of :func:`write_bucketed` as a bucketed table, so a join on ``keys`` does not shuffle it."""
    table_name = _temp_table_name()
    schema_ddl = to_ddl({field.name: field.dataType.simpleString() for field in layout})
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
        f" CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _temp_table_name() -> str:
    return f"ringwatch_{uuid.uuid4().hex}"
