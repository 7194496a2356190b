"""Key-based DataFrame operations that keep partitions balanced under data skew."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ringwatch.errors import InvalidDataError
from ringwatch.execution import MAX_BROADCAST_BYTES
from ringwatch.functions.measures import total
from ringwatch.schema import quoted

HOT_KEYS = 10_000
_KEY_CLASSES_PER_PARTITION = 64


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``, or an arbitrary row if no order is given.

    Spark applies the ``row_number() = 1`` filter within each input partition before the shuffle, so at most one row
    per key and partition is shuffled, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*(order_by or keys[:1]))
    return (
        rows.withColumn("_copy", F.row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )


def spread(rows: DataFrame, keys: Sequence[str], n_partitions: int | None) -> DataFrame:
    """Repartition by ``keys`` into ``n_partitions``, or leave partitioning to Spark if it is None."""
    return rows.repartition(n_partitions, *keys) if n_partitions else rows


def spread_copies(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None
) -> DataFrame:
    """Repartition wide rows with exact duplicates so that :func:`get_first_per_key` sorts only after the shuffle."""
    return repartition_with_partial_reduce(
        rows, keys, n_partitions, lambda hot_rows: get_first_per_key(hot_rows, keys)
    )


def repartition_with_partial_reduce(
    rows: DataFrame,
    keys: Sequence[str],
    n_partitions: int | None,
    reduce_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition by ``keys``, first applying ``reduce_func`` to hot keys to limit skew.

    ``reduce_func`` reduces each key to a few rows. It must be idempotent, as the reduction is repeated downstream.

    A key is hot if it would fill a partition on its own, so there are fewer hot keys than partitions. They are
    detected by counting rows in a few hash buckets per partition, which avoids storing or shuffling per-key counts.
    Other keys in a hot bucket are also reduced early, which does not affect the result.
    """
    if n_partitions:
        bucket = F.pmod(
            F.xxhash64(*keys), F.lit(_KEY_CLASSES_PER_PARTITION * n_partitions)
        )
        bucket_counts = rows.groupBy(bucket).count()
        if hot_buckets := bucket_counts.where(
            F.col("count") * n_partitions > bucket_counts.agg(F.sum("count")).scalar()
        ).collect():
            is_hot = bucket.isin([row[0] for row in hot_buckets])
            rows = rows.where(~is_hot).unionByName(reduce_func(rows.where(is_hot)))
    return spread(rows, keys, n_partitions)


def skew_join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner-join ``rows`` with a summary that has one row per key and the key's row count in the ``size`` column.

    Hot keys, those with more than ``1 / HOT_KEYS`` of the rows, use a broadcast join and are never shuffled. There
    are fewer than :data:`HOT_KEYS` of them. For summary rows with large strings or numeric arrays, the threshold
    rises to the row's fraction of :data:`MAX_BROADCAST_BYTES`. All other keys use a sort-merge join, regardless of
    Spark's size estimates. Both inputs are scanned multiple times, so they should be materialized.
    """
    keys = list(keys)
    n_bytes = sum(_get_variable_width_sizes(summary.schema), F.lit(0))
    min_share = F.greatest(F.lit(1 / HOT_KEYS), n_bytes / MAX_BROADCAST_BYTES)
    hot_summary = F.broadcast(
        summary.where(F.col(size) > min_share * summary.agg(F.sum(size)).scalar())
    )
    return rows.join(hot_summary, keys).unionByName(
        rows.join(hot_summary, keys, "left_anti").join(summary.hint("merge"), keys)
    )


def require_unique(rows: DataFrame, key: str, table_name: str) -> None:
    """Raise :class:`InvalidDataError` if ``key`` contains nulls or duplicates."""
    violations = (
        rows.groupBy(key).count().where((F.col("count") > 1) | F.isnull(key)).take(3)
    )
    if violations:
        raise InvalidDataError(
            f"{table_name}.{key} is not a key; see {[row[key] for row in violations]}."
        )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_counts(*counts: DataFrame) -> DataFrame:
    """Combine single-row count DataFrames with distinct column names into one row."""
    unioned = union_all(*counts)
    return unioned.agg(*[total(column).alias(column) for column in unioned.columns])


def _get_variable_width_sizes(schema: StructType, prefix: str = "") -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _get_variable_width_sizes(
                field.dataType, f"{prefix}{quoted(field.name)}."
            )
        elif isinstance(field.dataType, StringType):
            yield F.coalesce(F.octet_length(prefix + quoted(field.name)), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            yield F.coalesce(
                F.array_size(prefix + quoted(field.name)).cast("bigint") * 8, F.lit(0)
            )
