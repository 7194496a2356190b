"""Diagnostics for linking columns and settings, computed from group sizes without building the graph."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import materialize, create_literal_df
from ringwatch.functions.measures import fraud_count, pair_count, total
from ringwatch.functions.periods import (
    DAYS_PER_WEEK,
    SECONDS_PER_DAY,
    floor_div,
    time_bucket,
)
from ringwatch.operators.keyed import skew_join_summary, union_all
from ringwatch.operators.linking import (
    LinkRules,
    explode_entity_values,
    get_present_entities,
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_link_signal(
    keys: DataFrame,
    entities: Sequence[str],
    windows: Sequence[int],
    size_limits: Sequence[int],
) -> DataFrame:
    """Compute link counts and mean degree by class for each entity, window (in days) and group size limit.

    Each entity is evaluated independently. ``ratio`` is the mean degree of fraudulent transactions divided by that
    of legitimate ones. A ratio near 1 means the entity adds only noise.
    """
    entities = get_present_entities(keys, entities)
    windows = sorted(set(windows))
    size_limits = sorted(set(size_limits))
    groups = (
        explode_entity_values(keys, entities, "transaction_day", "isfraud")
        .withColumn("window_days", F.explode(F.lit(windows)))
        .groupBy(
            "entity",
            "entity_value",
            "window_days",
            time_bucket("window_days").alias("bucket"),
        )
        .agg(
            F.count("*").alias("size"),
            fraud_count().alias("n_fraud"),
            F.expr("count_if(isfraud = 0) as n_legit"),
        )
        .withColumn("max_group_size", F.explode(F.lit(size_limits)))
    )
    # Placeholder rows keep every parameter combination in the report, even when the input is empty.
    param_grid = create_literal_df(
        keys.sparkSession,
        product(entities, windows, size_limits),
        "entity string, window_days int, max_group_size int",
    )
    is_linking = F.expr(
        "entity_value is not null and bucket is not null and size between 2 and max_group_size"
    )
    degree = F.when(is_linking, F.col("size") - 1).otherwise(0)
    return (
        union_all(groups, param_grid)
        .groupBy(*param_grid.columns)
        .agg(
            F.count_if(is_linking).alias("n_groups"),
            total(F.when(is_linking, pair_count("size"))).alias("n_pairs"),
            F.try_divide(F.sum(degree * F.col("n_fraud")), F.sum("n_fraud")).alias(
                "fraud_avg_degree"
            ),
            F.try_divide(F.sum(degree * F.col("n_legit")), F.sum("n_legit")).alias(
                "legit_avg_degree"
            ),
            F.try_divide(
                100 * total(F.when(~is_linking, F.col("size"))), F.sum("size")
            ).alias("pct_isolated"),
            F.try_divide(F.sum("n_fraud"), F.sum("size")).alias("fraud_rate"),
        )
        .withColumn("ratio", F.try_divide("fraud_avg_degree", "legit_avg_degree"))
    )


def diagnose_entities(keys: DataFrame, rules: LinkRules) -> DataFrame:
    """Run :func:`compute_link_signal` with the entities, window and group size limit in ``rules``."""
    signal = compute_link_signal(
        keys, rules.entities, [rules.window_days], [rules.max_group_size]
    )
    return signal.select(
        "entity",
        "n_groups",
        "fraud_avg_degree",
        "legit_avg_degree",
        "ratio",
        "pct_isolated",
        "fraud_rate",
    )


def approximate_cardinality(keys: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Return non-null and approximate distinct counts per entity, by time bucket and overall (``period`` 'all').

    The overall estimate merges the per-bucket HyperLogLog sketches, so the input is scanned only once.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.count(entity).alias("n_rows"),
            F.hll_sketch_agg(
                F.when(F.isnotnull(entity), F.xxhash64(entity)), _SKETCH_BITS
            ).alias("sketch"),
        )
        for entity in get_present_entities(keys, entities)
    ]
    return (
        keys.groupBy("time_bucket")
        .agg(F.array(*sketches).alias("sketches"))
        .selectExpr("time_bucket", "inline(sketches)")
        .withColumn("period", F.expr("explode(array(string(time_bucket), 'all'))"))
        .where("n_rows > 0 and period is not null")
        .groupBy("entity", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def sliding_window_degree(
    keys: DataFrame, radius: int = DAYS_PER_WEEK * SECONDS_PER_DAY
) -> DataFrame:
    """For each transaction, count the others within ``radius`` seconds that share its card, its device, or either.

    Counts are differences of cumulative sums, so no pairs are generated and no group size limit is needed.
    """
    scopes_sql = """stack(3,
        'card',   card1, null,       card1 is not null,
        'device', null,  device_key, device_key is not null,
        'both',   card1, device_key, card1 is not null and device_key is not null
    ) as (kind, card, device, applies)"""
    transactions = materialize(
        keys.select("transactionid", "transactiondt", "card1", "device_key")
    )
    events = (
        transactions.selectExpr("transactionid", "transactiondt", scopes_sql)
        .where("applies and transactiondt is not null")
        .selectExpr(
            "transactionid", "transactiondt", "struct(kind, card, device) as scope"
        )
    )
    event_counts = events.groupBy("scope", "transactiondt").agg(F.count("*").alias("n"))
    window_counts = skew_join_summary(
        events,
        materialize(_with_sliding_window_sum(event_counts, radius)),
        ["scope", "transactiondt"],
        "n",
    )

    card, device, both = (
        total(F.expr(f"if(kind = '{kind}', nearby - 1, 0)"))
        for kind in ("card", "device", "both")
    )
    return (
        union_all(
            window_counts.select("transactionid", "scope.kind", "nearby"),
            transactions.select("transactionid"),
        )
        .groupBy("transactionid")
        .agg(
            card.alias("card_neighbors"),
            device.alias("device_neighbors"),
            (card + device - both).alias("degree"),
        )
    )


def _with_sliding_window_sum(event_counts: DataFrame, radius: int) -> DataFrame:
    """Add ``nearby``, the sum of ``n`` within ``radius`` seconds, to a DataFrame with one row per scope and second.

    Time is split into buckets of ``2 * radius`` seconds, and each row is replicated to the nearer adjacent bucket.
    This bounds each window partition at ``4 * radius`` rows, regardless of skew.
    """
    bucket_width = 2 * radius
    replicated = (
        event_counts.withColumn(
            "move",
            F.expr(
                f"explode(array(0, if(pmod(transactiondt, {bucket_width}) < {radius}, -1, 1)))"
            ),
        )
        .withColumn("stretch", floor_div("transactiondt", bucket_width) + F.col("move"))
        .withColumn(
            "second",
            F.expr(f"pmod(transactiondt, {bucket_width}) - move * {bucket_width}L"),
        )
    )
    bucket_window = Window.partitionBy("scope", "stretch").orderBy("second")
    sum_through_end = F.sum("n").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, radius)
    )
    sum_before_start = F.sum("n").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -radius - 1)
    )
    return (
        replicated.withColumn(
            "nearby", sum_through_end - F.coalesce(sum_before_start, F.lit(0))
        )
        .where("move = 0")
        .select(*event_counts.columns, "nearby")
    )
