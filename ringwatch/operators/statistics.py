"""Compute statistics for hundreds of numeric features at once. Results have one entry per feature."""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ringwatch.execution import materialize, create_literal_df
from ringwatch.functions.randomness import SEED
from ringwatch.functions.wide import array_literal_sql, string_array_literal
from ringwatch.operators.feature_table import FeatureTable

# The first histogram has this many buckets per unit of log(1 + |value|): 1.4 million from 0 to a billion.
_LOG_BUCKETS = 2**16
_LINEAR_BUCKETS = 2**20
_SKETCH_ACCURACY = 2_000
# Spark falls back to sort-based aggregation when a task holds sketches for more than 128 groups.
_SKETCH_GROUPS = 120
_BRACKET_SHARE = 1 / 16
# Candidate margins for the median bounds, which are the sample quantiles at 0.5 - margin and 0.5 + margin.
_MARGINS = tuple(2.0**-power for power in range(10, 1, -1))


@dataclass(frozen=True)
class Median:
    n_filled: int
    n_missing: int
    median: float


@dataclass(frozen=True)
class Moments:
    mean: float
    scale: float


class FeatureProfile:
    """Exact statistics for features with at least one non-null value in ``table``, which should be materialized.

    A quantile sketch of a sample gives tight bounds on each median. Clamping values to those bounds preserves the
    median but leaves few distinct values, and only their counts are shuffled. The counts also verify that the median
    is within the bounds; in the rare case that it is not, the feature is recounted without clamping.
    """

    def __init__(self, table: FeatureTable):
        self._names = table.numeric
        bounds = _brackets(table)
        self.counts = _count_clamped_values(table, bounds)
        is_out_of_bounds = F.expr(
            "greatest(sum(n_below), sum(n_above)) * 2 >= sum(n) as missed"
        )
        bounds_check_df = (
            self.counts.where("value is not null").groupBy("slot").agg(is_out_of_bounds)
        )
        if out_of_bounds_slots := {
            row.slot for row in bounds_check_df.where("missed").collect()
        }:
            self.counts = _count_clamped_values(
                table,
                {slot: bounds[slot] for slot in bounds.keys() - out_of_bounds_slots},
            )

    @cached_property
    def medians(self) -> dict[str, Median]:
        """The exact median of each feature, averaging the two middle values for an even count.

        Only histograms of bounded size are sorted. Each pass finds the bucket containing the median, and the next
        subdivides it, until a single value remains. One or two passes usually suffice.
        """
        medians, counts = {}, self.counts
        bucket = f"signum(value) * floor(log1p(abs(value)) * {_LOG_BUCKETS})"
        while True:
            unresolved = {}
            for row in _find_median_buckets(counts, bucket):
                if row.n_buckets == 2 or row.low == row.high:
                    median = (
                        row.low if row.low == row.high else row.low / 2 + row.high / 2
                    )
                    medians[self._names[row.slot]] = Median(
                        row.n_filled, row.n_missing, median
                    )
                else:
                    unresolved[row.slot] = row
            if not unresolved:
                return medians
            low, high = (
                _build_slot_lookup_sql(
                    {slot: row[bound] for slot, row in unresolved.items()}
                )
                for bound in ("low", "high")
            )
            counts = self.counts.selectExpr(
                "*", f"{low} as start", f"{high} as end"
            ).where("start is not null")
            bucket = f"""case when value < start then -1
                              when value > end then {_LINEAR_BUCKETS + 1}
                              else floor((value - start) / (end - start) * {_LINEAR_BUCKETS}) end"""

    @cached_property
    def moments(self) -> dict[str, Moments]:
        """The mean and population standard deviation (1 if it is 0) of each feature after median imputation.

        Values are centered on the median, so imputed nulls add nothing and catastrophic cancellation is avoided.
        """
        medians_by_slot = {
            self._names.index(name): stats.median
            for name, stats in self.medians.items()
        }
        centered_df = self.counts.selectExpr(
            "*", f"value - {_build_slot_lookup_sql(medians_by_slot)} as gap"
        )
        moments_df = centered_df.groupBy("slot").agg(
            F.expr("sum(n * gap + excess) / sum(n)"),
            F.expr("sum(n * gap * gap + 2 * gap * excess + squared_excess) / sum(n)"),
        )
        return {
            self._names[slot]: Moments(
                medians_by_slot[slot] + offset,
                math.sqrt(max(mean_square - offset * offset, 0)) or 1.0,
            )
            for slot, offset, mean_square in moments_df.collect()
            if slot in medians_by_slot
        }


def approximate_medians(table: FeatureTable) -> DataFrame:
    """Return ``n_filled`` and ``approx_median`` (rank error at most 0.05%) for each feature that is not all null.

    The table is scanned once, and only fixed-size sketches are shuffled, regardless of feature cardinality.
    """
    feature = string_array_literal(table.numeric)[F.col("slot")].alias("feature")
    return _sketch_quantiles(table, 0.5).select(
        feature, "n_filled", F.col("quantiles").alias("approx_median")
    )


def count_non_nulls(table: FeatureTable) -> dict[str, int]:
    """Count the non-null values of each numeric and categorical feature."""
    indicators_sql = "".join(
        f" || array(if({name} is null, null, 1d))" for name in table.categorical
    )
    exploded_df = table.rows.selectExpr(
        f"posexplode(numbers{indicators_sql}) as (slot, value)"
    )
    counts = dict(exploded_df.groupBy("slot").agg(F.count("value")).collect())
    return {
        name: counts.get(slot, 0)
        for slot, name in enumerate((*table.numeric, *table.categorical))
    }


def compute_drift(table: FeatureTable) -> DataFrame:
    """Return each feature's null rate and mean in the 'train' and 'test' splits, and the ``shift`` of the mean between
    them in training standard deviations.

    Each task keeps only a few running sums per feature and split, regardless of cardinality.
    """
    exploded_df = table.where("split in ('train', 'test')").cells(
        "split = 'train' as trains"
    )
    agg_exprs = (
        "count_if(value is null) / count(*) as null_share",
        "avg(value) as mean",
        "if(min(value) < max(value), stddev_pop(value), null) as spread",
    )
    summaries = (
        exploded_df.groupBy("trains", "slot").agg(*map(F.expr, agg_exprs)).collect()
    )
    train_stats, test_stats = (
        {row.slot: row for row in summaries if row.trains == is_train}
        for is_train in (True, False)
    )

    rows = []
    empty_stats = Row(null_share=None, mean=None, spread=None)
    for slot, feature in enumerate(table.numeric):
        train = train_stats.get(slot, empty_stats)
        test = test_stats.get(slot, empty_stats)
        shift = (
            (test.mean - train.mean) / train.spread
            if train.spread and test.mean is not None
            else None
        )
        rows.append(
            (feature, train.null_share, test.null_share, train.mean, test.mean, shift)
        )
    return create_literal_df(
        table.rows.sparkSession,
        rows,
        "feature string, train_null_share double, test_null_share double, train_mean double, test_mean double,"
        " shift double",
    )


def _sketch_quantiles(
    table: FeatureTable, probabilities: float | list[float]
) -> DataFrame:
    """Return ``(slot, n_filled, quantiles)`` using one sketch per feature, spread over a fixed number of groups."""
    offsets = range(0, len(table.numeric), _SKETCH_GROUPS)
    zipped_slices = F.arrays_zip(
        *[
            F.slice("numbers", start + 1, _SKETCH_GROUPS).alias(f"from_{start}")
            for start in offsets
        ]
    )
    summaries = [
        F.struct(
            (F.col("place") + start).alias("slot"),
            F.count(f"values.from_{start}").alias("n_filled"),
            F.percentile_approx(
                f"values.from_{start}", probabilities, _SKETCH_ACCURACY
            ).alias("quantiles"),
        )
        for start in offsets
    ]
    return (
        table.rows.select(F.posexplode_outer(zipped_slices).alias("place", "values"))
        .groupBy("place")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .where("n_filled > 0")
    )


def _brackets(table: FeatureTable) -> dict[int, tuple[float, float]]:
    """Return median bounds by slot, at least six standard errors (in rank) below and above the sample median."""
    if not table.numeric:
        return {}
    sample = table.transform(lambda df: df.sample(_BRACKET_SHARE, SEED))
    bounds = {}
    for row in _sketch_quantiles(
        sample, [0.5 + sign * margin for margin in _MARGINS for sign in (-1, 1)]
    ).collect():
        margin_index = bisect_left(
            _MARGINS, 3 / math.sqrt(row.n_filled) + 1 / _SKETCH_ACCURACY
        )
        if margin_index < len(_MARGINS):
            bounds[row.slot] = tuple(
                row.quantiles[2 * margin_index : 2 * margin_index + 2]
            )
    return bounds


def _count_clamped_values(
    table: FeatureTable, bounds: dict[int, tuple[float, float]]
) -> DataFrame:
    """Return ``(slot, value, n)`` after clamping to ``bounds``, with counts below and above and their ``excess``."""
    low, high = (
        _build_slot_lookup_sql(
            {slot: interval[side] for slot, interval in bounds.items()}
        )
        for side in (0, 1)
    )
    clamp_sql = (
        f"if(value is null, null, least(greatest(value, {low}), {high})) as value"
    )
    agg_exprs = (
        "count(*) as n",
        "count_if(own < value) as n_below",
        "count_if(own > value) as n_above",
        "sum(own - value) as excess",
        "sum((own - value) * (own - value)) as squared_excess",
    )
    clamped_df = table.cells().selectExpr("slot", "value as own", clamp_sql)
    return materialize(clamped_df.groupBy("slot", "value").agg(*map(F.expr, agg_exprs)))


def _build_slot_lookup_sql(values: dict[int, float]) -> str:
    """Build a SQL expression that looks up the ``slot`` column in ``values``."""
    return f"get({array_literal_sql([values.get(slot) for slot in range(max(values, default=0) + 1)], 'double')}, slot)"


def _find_median_buckets(counts: DataFrame, bucket: str) -> list[Row]:
    """Return the ``low`` to ``high`` range of each feature's median bucket. ``bucket`` must be order-preserving.

    If the median falls between two buckets, ``low`` and ``high`` are the two values adjacent to it.
    """
    return (
        counts.groupBy("slot", F.expr(f"{bucket} as bucket"))
        .agg(
            F.expr("sum(n) as n"),
            F.expr("min(value) as low"),
            F.expr("max(value) as high"),
        )
        .selectExpr(
            "*",
            "sum(n) over (partition by slot order by bucket nulls last) as through",
            "sum(if(bucket is null, 0, n)) over (partition by slot) as n_filled",
            "sum(if(bucket is null, n, 0)) over (partition by slot) as n_missing",
        )
        .where(
            "bucket is not null and through > (n_filled - 1) div 2 and through - n <= n_filled div 2"
        )
        .groupBy("slot", "n_filled", "n_missing")
        .agg(
            F.expr("count(*) as n_buckets"),
            F.expr("max(low) as low"),
            F.expr("min(high) as high"),
        )
        .collect()
    )
