"""Mixing sources to target weights. Only built-in functions are used.

Each source gets a budget. Whole epochs of the source are taken as long as they fit, and the rest is drawn without
replacement by Efraimidis and Spirakis's method: every document gets an exponential key divided by its quality weight,
and documents are taken in the order of their keys until the running size reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir, materialize_columnar
from ringwatch.functions.measures import total
from ringwatch.functions.randomness import SEED, uniform
from ringwatch.llm.expressions import SYMBOLS, unique_column_name
from ringwatch.operators.keyed import skew_join_summary
from ringwatch.operators.ordering import with_position, with_running_aggregates

MIN_QUALITY = 1e-6


def heuristic_quality_weight(text: Column) -> Column:
    """A cheap quality weight: 1 for plain prose, and half as much for every 5% of symbols and exclamation marks."""
    share = F.regexp_count(text, F.lit(f"[{SYMBOLS}!]")) / F.greatest(
        F.length(text), F.lit(1)
    )
    return F.pow(0.5, share / 0.05)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the sources in code point order, null last, take the weights of ``cycle`` in turn."""
    ranked = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Decide how many ``copies`` of each document the mix takes; also adds ``size``, ``source_size`` and ``target``.

    The sources share ``budget_share`` times the size of the corpus by ``weights(source, weight)``. No target exceeds
    ``max_epochs`` times its source's size; the excess is shared among the other sources. A source ends within half
    a document of its target. The same ``seed`` gives the same mix on any cluster.

    Null is a source like any other. A source without a positive weight gets nothing, and one with several gets their
    sum. A null size is 0, and a quality that is null or not positive is drawn last. Every row counts and is returned;
    rows equal in id, size and quality tie and are taken together, even beyond the target.
    """
    source = unique_column_name(docs, "source")
    plan = unique_column_name(docs, "plan")
    size = F.coalesce(size, F.lit(0)).cast("bigint")
    key = -F.log(uniform(seed, "doc_id", size)) / F.greatest(
        F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY)
    )

    with ScratchDir(docs.sparkSession) as scratch:
        keyed = scratch.table(
            docs.select(
                _null_safe_source_key().alias("source"),
                size.alias("size"),
                key.alias("key"),
            )
        )
        sources = scratch.table(_compute_source_weights(keyed, weights, max_epochs))
        budgets = _allocate_budget(sources, budget_share)
        plans = materialize_columnar(
            budgets.join(_find_cutoff_keys(keyed, budgets), "source", "left")
        )

    # With each source's last key known, a row decides for itself, so the texts of large sources never move.
    details = F.struct("n_docs", "source_size", "target", "epochs", "last_key").alias(
        plan
    )
    plans = plans.select(F.col("source").alias(source), details)
    planned = skew_join_summary(
        docs.withColumn(source, _null_safe_source_key()),
        plans,
        [source],
        f"{plan}.n_docs",
    )
    drawn = F.coalesce(key <= F.col(plan).last_key, F.lit(False))
    return planned.withColumns(
        {
            "size": size,
            "source_size": F.col(plan).source_size,
            "target": F.col(plan).target,
            "copies": F.col(plan).epochs + drawn.cast("int"),
        }
    ).drop(source, plan)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` as often as it is taken, with its ``epoch`` from 0."""
    epochs = F.transform(
        F.array_repeat(F.lit(0), F.col("copies")), lambda _, epoch: epoch
    )
    return mixed.withColumn("epoch", F.explode(epochs))


def _null_safe_source_key() -> Column:
    """The source in a form that joins even when it is null."""
    return F.struct(F.col("source").alias("name"))


def _compute_source_weights(
    keyed: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    sizes = keyed.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    given = weights.where("weight > 0 and not isnan(weight)").select(
        _null_safe_source_key().alias("source"), "weight"
    )
    summed = given.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
    weighed = sizes.join(summed, "source", "left").fillna({"weight": 0.0})
    return weighed.withColumn("cap", F.col("source_size") * float(max_epochs))


def _allocate_budget(sources: DataFrame, budget_share: float) -> DataFrame:
    """Add ``target``, ``epochs`` and ``rest``. The budget per weight rises until no further source meets its cap."""
    level, n_capped = 0.0, None
    while True:
        capped = (F.col("weight") > 0) & (F.col("cap") <= F.col("weight") * level)
        corpus, found, settled, free_weight = sources.agg(
            total("source_size"),
            F.count_if(capped),
            total(F.when(capped, F.col("cap"))),
            total(F.when(~capped, F.col("weight"))),
        ).first()
        if found == n_capped or not free_weight:
            break
        level = max(level, (budget_share * corpus - settled) / free_weight)
        n_capped = found
    return (
        sources.withColumn("target", F.least("cap", F.col("weight") * level))
        .withColumn(
            "epochs", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _find_cutoff_keys(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the key of the last document that brings the fractional epoch nearer to its budget."""
    open_budgets = budgets.where("rest > 0").select("source", "n_docs", "rest")
    candidates = skew_join_summary(keyed, open_budgets, ["source"], "n_docs")
    summed = with_running_aggregates(
        candidates, ["source"], ["key"], sums={"reached": "size"}
    )
    return (
        summed.where("reached - size / 2 < rest")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
