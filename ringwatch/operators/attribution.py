"""Global and per-payment feature attribution for a forest, using exact Shapley values."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import create_literal_df
from ringwatch.functions import vectors
from ringwatch.functions.measures import rounded_score, is_graph_feature
from ringwatch.functions.randomness import SEED, uniform
from ringwatch.functions.wide import string_array_literal
from ringwatch.models.forest import Forest
from ringwatch.operators.forest import IMPORTANCE_DECIMALS, score, get_top_features
from ringwatch.operators.matrix import VECTOR_TYPE, Matrix

log = logging.getLogger(__name__)

SAMPLE_SIZE = 2_000
N_REPORTED_FEATURES = 30
N_CASES = 3
N_REASONS = 5
_SAMPLE_TASKS = 8
# Node count at which distributing the trees across tasks outweighs the cost of replicating the sample to each task.
_LARGE_FOREST_NODES = 50_000


def shapley_values(matrix: Matrix, forest: Forest, n_partitions: int = 1) -> DataFrame:
    """Return one row per payment and feature. A payment's contributions plus ``base_value`` sum to its score.

    With ``n_partitions``, the trees are split across that many tasks, each of which processes all rows. Use this for a
    bounded sample, where partitioning by row would leave each task so few rows that per-node overhead dominates.
    """
    return (
        _compute_contributions(
            matrix.keeping("transactionid").aligned(forest.features),
            forest,
            n_partitions,
        )
        .select(
            "transactionid", F.posexplode("contributions").alias("slot", "contribution")
        )
        .select(
            "transactionid",
            string_array_literal(forest.features)[F.col("slot")].alias("feature"),
            "contribution",
            F.lit(forest.base_value).alias("base_value"),
        )
    )


def compute_global_importance(
    matrix: Matrix, forest: Forest, count: int | None = None, n_partitions: int = 1
) -> DataFrame:
    """Rank the forest's features by mean absolute contribution over the matrix, optionally only the top ``count``."""
    means = (
        shapley_values(matrix, forest, n_partitions)
        .groupBy("feature")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs_shap"),
            F.avg("contribution").alias("mean_shap"),
        )
    )
    return get_top_features(
        means, "mean_abs_shap", len(forest.features) if count is None else count
    )


def sample_payments(
    payments: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` payments, or all of them if there are fewer.

    Selects the payments with the lowest random keys. Only keys up to a threshold are sorted. The threshold admits
    ``2 * size + 200`` rows on average, so the probability of getting fewer than ``size`` is below 1e-40.
    """
    random_key = uniform(seed, "transactionid")
    candidates = payments.where(random_key * payments.count() <= 2 * size + 200)
    return candidates.orderBy(random_key, "transactionid").limit(size)


def build_importance_report(
    test: Matrix, forest: Forest, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the :data:`N_REPORTED_FEATURES` most important features, estimated on a sample of ``test``."""
    sample = sample_payments(test.keeping("transactionid").rows, sample_size)
    if (
        len(forest.trees) >= _SAMPLE_TASKS
        and sum(len(tree.weight) for tree in forest.trees) >= _LARGE_FOREST_NODES
    ):
        ranked = compute_global_importance(
            test.over(sample), forest, N_REPORTED_FEATURES, _SAMPLE_TASKS
        )
    else:
        repartitioned = test.over(sample.repartition(_SAMPLE_TASKS, "transactionid"))
        ranked = compute_global_importance(repartitioned, forest, N_REPORTED_FEATURES)
    rounded = F.bround("mean_abs_shap", 6).alias("mean_abs_shap")
    return ranked.select("importance_rank", "feature", rounded, "is_graph_feature")


def select_top_fraud_cases(
    test: Matrix, forest: Forest, count: int = N_CASES
) -> Matrix:
    """Return the ``count`` highest-scoring fraud cases, with ``case_rank`` and ``fraud_probability``.

    Falls back to the highest-scoring payments only if ``test`` contains no fraud at all.
    """
    scored = score(test.keeping("transactionid", "isfraud"), forest, keep_cells=True)
    top_rows = scored.orderBy(
        F.desc("isfraud"), rounded_score().desc(), "transactionid"
    ).take(count)
    fraud_rows = [case for case in top_rows if case.isfraud == 1]
    if not fraud_rows:
        log.warning(
            "The test rows hold no fraud; the highest-scored payments are picked instead."
        )
    cases = [(*case, rank) for rank, case in enumerate(fraud_rows or top_rows, 1)]
    case_schema = scored.withColumn("case_rank", F.lit(0)).schema
    return test.over(create_literal_df(scored.sparkSession, cases, case_schema))


def get_top_contributions(
    matrix: Matrix, forest: Forest, count: int = N_REASONS
) -> DataFrame:
    """Return each payment's top ``count`` contributions by absolute value, with the model's input values."""
    count = min(count, len(forest.features))

    def select_top_contributions(values: np.ndarray) -> np.ndarray:
        contributions = forest.shapley_values(values)
        # The forest's features are sorted by name, so a stable sort breaks ties by name.
        indices = np.argsort(
            -np.abs(contributions).round(IMPORTANCE_DECIMALS), axis=1, kind="stable"
        )[:, :count]
        return np.hstack(
            [
                indices,
                *(
                    np.take_along_axis(array, indices, axis=1)
                    for array in (values, contributions)
                ),
            ]
        )

    return (
        matrix.keeping("transactionid")
        .aligned(forest.features)
        .map(select_top_contributions, "found", VECTOR_TYPE)
        .selectExpr("*", f"posexplode(slice(found, 1, {count})) as (place, slot)")
        .select(
            "transactionid",
            F.expr("place + 1 as driver_rank"),
            string_array_literal(forest.features)[F.col("slot").cast("int")].alias(
                "feature"
            ),
            F.expr(f"found[{count} + place] as feature_value"),
            F.expr(f"found[{2 * count} + place] as contribution"),
        )
        .withColumn("is_graph_feature", is_graph_feature())
    )


def _compute_contributions(
    matrix: Matrix, forest: Forest, n_partitions: int
) -> DataFrame:
    """Compute each payment's ``contributions`` vector, aggregated over all trees."""
    n_partitions, read_cells = min(n_partitions, len(forest.trees)), matrix.reader()
    if n_partitions <= 1:
        return matrix.map(forest.shapley_values, "contributions", VECTOR_TYPE)

    def compute_partial_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            for part in np.unique(parts):
                rows = batch.filter(parts == part)
                subforest = Forest(forest.features, forest.trees[part::n_partitions])
                shap = subforest.shapley_values(read_cells(rows["cells"])) * (
                    len(subforest.trees) / len(forest.trees)
                )
                yield rows.drop_columns("cells").append_column(
                    "cells", vectors.to_lists(shap)
                )

    indexed = matrix.rows.withColumn("row", F.monotonically_increasing_id())
    exploded = indexed.selectExpr(
        "row",
        "transactionid",
        f"explode(sequence(0, {n_partitions - 1})) as part",
        "cells",
    )
    sum_expr = f"""aggregate(shares.cells, array_repeat(0d, {len(forest.features)}),
                          (sums, share) -> zip_with(sums, share, (a, b) -> a + b))"""
    return (
        exploded.repartitionById(n_partitions, "part")
        .mapInArrow(compute_partial_contributions, exploded.schema)
        .groupBy("row", "transactionid")
        .agg(F.sort_array(F.collect_list(F.struct("part", "cells"))).alias("shares"))
        .selectExpr("transactionid", f"{sum_expr} as contributions")
    )
