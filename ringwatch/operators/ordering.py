"""Global row numbers and running aggregates that avoid moving a whole table or group to a single partition.

Rows are range-partitioned by the sort order. Each range is processed independently, then combined with the totals
of the preceding ranges. The size of the per-range totals table is bounded by the number of shuffle partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import materialize
from ringwatch.functions.wide import array_literal_sql
from ringwatch.operators.keyed import spread, union_all

FOLD_CHUNK_SIZE = 100_000
_RUN_LENGTH = 256
# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
    n_partitions: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers by ``order_by``, which must not produce ties.

    The result is materialized in that order across ``n_partitions`` range partitions. If None, Spark picks the count.
    """
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    return number_rows(partitioned_df.sortWithinPartitions(*order_by), name, start)


def number_rows(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Assign consecutive row numbers in the existing row order."""
    indexed_df = materialize(df.withColumn(name, F.monotonically_increasing_id()))
    partition_id_sql = f"shiftright({name}, {_ROW_OFFSET_BITS})"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_sql = f"{array_literal_sql(list(offsets), 'bigint')}[{partition_id_sql}]"
    return indexed_df.withColumn(
        name, F.expr(f"{offset_sql} + {name} % {2**_ROW_OFFSET_BITS}")
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    ranges: Column | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add running sums and maxima, including the current row, per ``group_cols`` and ordered by ``order_by``.

    ``sums`` and ``maxima`` map output column names to their inputs. Summed inputs must not be null. Range boundaries
    are sampled unless ``ranges`` supplies a range ID, which must be non-decreasing in ``order_by`` and bound both the
    number and size of the ranges. Explicit ranges are distributed across ``n_partitions`` partitions, if set.
    """
    agg_specs = [
        (name, value, F.sum, _add_carry) for name, value in (sums or {}).items()
    ]
    agg_specs += [
        (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
    ]
    ranged_df = df.withColumn(
        "_group", F.struct(*group_cols) if group_cols else F.lit(0)
    )
    if ranges is None:
        ranged_df = materialize(
            ranged_df.repartitionByRange(*group_cols, *order_by).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    else:
        ranged_df = ranged_df.withColumn("_range", ranges)

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        ranged_df.groupBy("_group", "_range")
        .agg(*[agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs])
        .select(
            "_group",
            "_range",
            F.count("*").over(preceding_window).alias("_earlier"),
            F.struct(
                *[
                    agg_fn(name).over(preceding_window).alias(name)
                    for name, _, agg_fn, _ in agg_specs
                ]
            ).alias("_carried"),
        )
        .where("_earlier > 0")
    )
    if ranges is None:
        # Only a partition's first group can continue from an earlier one, so this has at most one row per partition.
        carry_df = F.broadcast(carry_df)
    else:
        # Spark drops constant join keys, so partitioning by a constant _group would cause a second shuffle.
        ranged_df = spread(
            ranged_df, ["_group", "_range"] if group_cols else ["_range"], n_partitions
        )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        combine_fn(agg_fn(value).over(running_window), F.col("_carried")[name]).alias(
            name
        )
        for name, value, agg_fn, combine_fn in agg_specs
    ]
    return ranged_df.join(carry_df, ["_group", "_range"], "left").select(
        *df.columns, *running_cols
    )


def fold_in_order(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    start: Column,
    step: Callable[[Column, Column], Column],
    chunk_size: int = FOLD_CHUNK_SIZE,
) -> DataFrame:
    """Run a state machine over each key's rows, and return ``key`` and the state's fields after every row.

    Use this for logic that a running aggregate cannot express. The struct ``start`` is each key's initial state, and
    ``step(state, row)`` returns the next state. Rows are folded in chunks of ``chunk_size``, each resuming from the
    previous chunk's final state, so a key with many rows needs more passes but no additional memory.
    """
    ranked_df = with_running_aggregates(df, [key], order_by, sums={"_rank": F.lit(1)})
    chunks_df = materialize(
        ranked_df.groupBy(key, F.expr(f"(_rank - 1) div {chunk_size} as _chunk")).agg(
            F.sort_array(
                F.collect_list(F.struct("_rank", *df.drop(key).columns))
            ).alias("_rows")
        )
    )
    states = _accumulate_states(F.col("_rows"), F.col("_state"), step).alias("_states")
    chunk_results = [
        chunks_df.where("_chunk = 0").withColumn("_state", start).select(key, states)
    ]
    for index in range(chunks_df.agg(F.max("_chunk")).first()[0] or 0):
        chunk_results[-1] = materialize(chunk_results[-1])
        last_state_df = chunk_results[-1].select(
            key, F.element_at("_states", -1).alias("_state")
        )
        chunk_results.append(
            chunks_df.where(F.col("_chunk") == index + 1)
            .join(last_state_df, key)
            .select(key, states)
        )
    return union_all(*chunk_results).select(key, F.inline_outer("_states"))


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, ranked from 1. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def _add_carry(within_range: Column, carried: Column) -> Column:
    return within_range + F.coalesce(carried, F.lit(0))


def _accumulate_states(
    rows: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return the state after each of ``rows``. Appending copies the array, so states are built in small batches."""

    def append_state(states: Column, row: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), row)))

    def append_batch(batches: Column, start_index: Column) -> Column:
        batch = F.aggregate(
            F.slice(rows, start_index, _RUN_LENGTH),
            F.slice(F.element_at(batches, -1), -1, 1),
            append_state,
        )
        return F.concat(batches, F.array(F.slice(batch, 2, _RUN_LENGTH)))

    batches = F.aggregate(
        F.sequence(F.lit(1), F.size(rows), F.lit(_RUN_LENGTH)),
        F.array(F.array(start)),
        append_batch,
    )
    return F.slice(F.flatten(batches), 2, F.size(rows))
