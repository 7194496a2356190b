"""Chronological splits of the labelled payments that prevent temporal leakage during training.

Each split is defined by the payment at which it begins. Once these cutoffs are known, split assignment is a column
expression over ``isfraud``, ``transactiondt`` and ``transactionid`` that works on any payments table without a join.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ringwatch.execution import run_concurrently, materialize
from ringwatch.operators.ordering import with_position

# Cumulative fraction of the labelled payments at which each split ends. Row counts are rounded down.
TRAIN_TEST = {"train": Fraction(8, 10), "test": Fraction(1)}
TRAIN_VAL_TEST = {"train": Fraction(7, 10), "val": Fraction(8, 10), "test": Fraction(1)}

_SKETCH_ACCURACY = 10_000
# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY; search intervals use five times that as a margin.
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY


def with_time_position(
    payments: DataFrame, output_col: str, n_partitions: int | None = None
) -> DataFrame:
    """Add a zero-based row number ordered by time, with nulls last and ties broken by transaction ID."""
    return with_position(
        payments,
        [F.asc_nulls_last("transactiondt"), "transactionid"],
        output_col,
        n_partitions=n_partitions,
    )


def split_by_position(
    transactions: DataFrame, split_bounds: Mapping[str, Fraction]
) -> DataFrame:
    """Return the chronological ``position`` and ``split`` of each labelled payment."""
    ranked_df = with_time_position(_select_labelled(transactions), "position")
    n_labelled = ranked_df.count()
    conditions = {
        name: F.col("position") < math.floor(fraction * n_labelled)
        for name, fraction in split_bounds.items()
    }
    return ranked_df.select(
        "transactionid", "position", _first_matching_name(conditions).alias("split")
    )


def build_split_column(
    transactions: DataFrame, split_bounds: Mapping[str, Fraction]
) -> Column:
    """Build a column with each payment's split name, or null if it is unlabelled or falls after the last split."""
    cutoffs = _find_quantile_payments(
        _select_labelled(transactions),
        [fraction for fraction in split_bounds.values() if fraction < 1],
    )
    conditions = {
        name: _is_before(cutoffs[fraction]) if fraction in cutoffs else F.lit(True)
        for name, fraction in split_bounds.items()
    }
    return F.when(F.isnotnull("isfraud"), _first_matching_name(conditions))


def _select_labelled(transactions: DataFrame) -> DataFrame:
    return transactions.where("isfraud is not null").select(
        "transactionid", "transactiondt"
    )


def _first_matching_name(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def _is_before(cutoff: Row) -> Column:
    if cutoff.transactiondt is None:
        return F.isnotnull("transactiondt") | (
            F.col("transactionid") < cutoff.transactionid
        )
    time = F.col("transactiondt")
    return (time < cutoff.transactiondt) | (
        (time == cutoff.transactiondt) & (F.col("transactionid") < cutoff.transactionid)
    )


def _find_quantile_payments(
    labelled_df: DataFrame, fractions: Sequence[Fraction]
) -> dict[Fraction, Row]:
    """Return the exact payment at position ``floor(fraction * n)`` for each fraction.

    A quantile sketch narrows each search to a time interval. Only the payments inside these intervals are sorted;
    the rest are just counted.
    """
    times_df = materialize(
        labelled_df.withColumn(
            "time", F.expr("coalesce(double(transactiondt), double('inf'))")
        )
    )
    percentiles = [
        min(max(float(fraction) + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for fraction in fractions
        for sign in (-1, 1)
    ]
    n_labelled, time_bounds = times_df.agg(
        F.count("*"), F.percentile_approx("time", percentiles, _SKETCH_ACCURACY)
    ).first()
    if n_labelled == 0:
        return {}

    starts, ends = time_bounds[::2], time_bounds[1::2]
    in_interval = reduce(
        or_,
        (
            F.col("time").between(start, end)
            for start, end in zip(starts, ends, strict=True)
        ),
    )
    ranked_df, skipped_counts = run_concurrently(
        times_df.sparkSession,
        lambda: with_time_position(times_df.where(in_interval), "place"),
        times_df.where(~in_interval)
        .agg(*(F.count_if(F.col("time") < start) for start in starts))
        .first,
    )
    positions = {
        fraction: math.floor(fraction * n_labelled) - n_skipped
        for fraction, n_skipped in zip(fractions, skipped_counts, strict=True)
    }
    rows_by_position = {
        row.place: row
        for row in ranked_df.where(F.col("place").isin(*positions.values())).collect()
    }
    return {
        fraction: rows_by_position[position] for fraction, position in positions.items()
    }
