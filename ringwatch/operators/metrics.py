"""Model evaluation metrics for DataFrames with ``isfraud`` and ``fraud_probability`` columns."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import materialize, create_literal_df, estimate_sort_partitions
from ringwatch.functions.measures import (
    rounded_score,
    fraud_amount,
    fraud_count,
    predicted_fraud,
    total,
)
from ringwatch.functions.periods import time_bucket
from ringwatch.operators.keyed import repartition_with_partial_reduce, union_all
from ringwatch.operators.ordering import with_running_aggregates

# Number of ranges that [0, 1] is split into. At nine decimal places, each holds at most 100,000 distinct scores.
_SCORE_RANGES = 10_000
_SCORE_QUANTILES = 2_000
# Task memory footprint of one distinct score, in values, including its group, range, counts and Spark's pointers.
_VALUES_PER_SCORE = 12


def compute_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_fraud``, and exact ``roc_auc`` and ``pr_auc`` over each group's labelled rows.

    ``roc_auc`` is the probability that a fraudulent payment scores higher than a legitimate one, with ties counting
    half. ``pr_auc`` is non-interpolated average precision. Both are null unless both classes are present.
    """
    labelled_df = materialize(
        scored_df.where("isfraud is not null").select(
            *group_cols, "isfraud", "fraud_probability"
        )
    )
    return _compute_ranking_metrics(
        labelled_df,
        group_cols,
        estimate_sort_partitions(labelled_df, _VALUES_PER_SCORE),
    )


def _compute_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Count and rank materialized scores in ``n_partitions`` tasks. See :func:`compute_ranking_metrics`."""
    key_cols = [*group_cols, "score"]

    def sum_label_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            F.sum("fraud").alias("fraud"), F.sum("legit").alias("legit")
        )

    label_indicators = F.expr("bigint(isfraud = 1) as fraud"), F.expr(
        "bigint(isfraud = 0) as legit"
    )
    indicators_df = scored_df.where("isfraud is not null").select(
        *group_cols, rounded_score().alias("score"), *label_indicators
    )
    score_counts_df = sum_label_counts(
        repartition_with_partial_reduce(
            indicators_df, key_cols, n_partitions, sum_label_counts
        )
    )
    running_sums = {"fraud_above": "fraud", "legit_above": "legit"}
    range_id = -F.floor(F.col("score") * _SCORE_RANGES)
    cumulative_df = with_running_aggregates(
        score_counts_df,
        group_cols,
        [F.desc("score")],
        sums=running_sums,
        ranges=range_id,
        n_partitions=n_partitions,
    )
    totals_df = cumulative_df.groupBy(*group_cols).agg(
        total("fraud").alias("n_fraud"),
        total("legit").alias("n_legit"),
        F.expr("sum(legit * (fraud_above - fraud / 2)) as wins"),
        F.expr(
            "sum(fraud * (fraud_above / (fraud_above + legit_above))) as precisions"
        ),
    )
    return totals_df.selectExpr(
        *group_cols,
        "n_fraud + n_legit as n_rows",
        "n_fraud",
        "if(n_fraud > 0 and n_legit > 0, wins / n_fraud / n_legit, null) as roc_auc",
        "if(n_fraud > 0 and n_legit > 0, precisions / n_fraud, null) as pr_auc",
    )


def approximate_ranking_metrics(
    scored_df: DataFrame, group_col: str, group_values: Sequence[str]
) -> DataFrame:
    """Approximate :func:`compute_ranking_metrics` for the given ``group_values`` using a few thousand score bins.

    Bin edges are quantiles of each group's fraud scores, and each edge gets its own bin. Regardless of the score
    distribution, a bin with multiple distinct scores therefore holds under 0.1% of a group's fraudulent payments.
    """
    group_scores_df = materialize(
        scored_df.where(F.col(group_col).isin(*group_values)).select(
            group_col, "isfraud", rounded_score().alias("score")
        )
    )
    percentiles_sql = ", ".join(
        f"{step / _SCORE_QUANTILES}d" for step in range(_SCORE_QUANTILES + 1)
    )
    quantiles = F.expr(
        f"percentile_approx(score, array({percentiles_sql}), {10 * _SCORE_QUANTILES})"
    )
    edges = {
        edge
        for _, group_edges in group_scores_df.where("isfraud = 1")
        .groupBy(group_col)
        .agg(quantiles)
        .collect()
        for edge in group_edges
    }
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *edges,
            *(math.nextafter(edge, math.inf) for edge in edges),
        }
    )
    binned_df = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(
        group_scores_df
    )
    return _compute_ranking_metrics(
        binned_df.withColumn("fraud_probability", F.col("bin") / len(splits)),
        [group_col],
    )


def compute_weekly_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute weekly payment and alert volumes, plus ranking metrics over each week's labelled payments."""
    weekly_df = materialize(
        scored_df.where("transaction_day is not null").select(
            time_bucket().alias("time_bucket"), "isfraud", "fraud_probability"
        )
    )
    volumes_df = weekly_df.groupBy("time_bucket").agg(
        F.count("*").alias("n_transactions"),
        F.sum(predicted_fraud()).alias("n_flagged"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.count("isfraud").alias("n_labelled"),
        fraud_count().alias("n_fraud"),
    )
    metrics_df = _compute_ranking_metrics(
        weekly_df,
        ["time_bucket"],
        estimate_sort_partitions(weekly_df, _VALUES_PER_SCORE),
    )
    return volumes_df.join(
        metrics_df.select("time_bucket", "roc_auc", "pr_auc"), "time_bucket", "left"
    )


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and detected fraud amount at each whole-percent threshold."""
    # Multiplying by 100 is inexact near an integer, so round first, then compare against the actual threshold.
    nearest_pct_sql = "rint(fraud_probability * 100)"
    score_counts_df = scored_df.groupBy(
        F.expr(
            f"int({nearest_pct_sql}) - int(fraud_probability < {nearest_pct_sql} / 100) as reached"
        )
    ).agg(
        fraud_count().alias("fraud"),
        F.expr("count_if(isfraud = 0) as legit"),
        fraud_amount().alias("amount"),
    )
    placeholder_df = create_literal_df(scored_df.sparkSession, [(0,)], "reached int")
    is_flagged = F.expr("reached >= threshold_pct")
    true_positives = total(F.when(is_flagged, F.col("fraud")))
    false_positives = total(F.when(is_flagged, F.col("legit")))
    return (
        union_all(score_counts_df, placeholder_df)
        .withColumn("threshold_pct", F.expr("explode(sequence(0, 100))"))
        .groupBy("threshold_pct")
        .agg(
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            (total("fraud") - true_positives).alias("false_negatives"),
            (total("legit") - false_positives).alias("true_negatives"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            F.try_divide(true_positives, total("fraud")).alias("recall"),
            total(F.when(is_flagged, F.col("amount"))).alias("caught_amount"),
        )
    )


def compute_score_histogram(scored_df: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute the count and fraction of each label's rows per equal-width probability bin, including empty bins."""
    counts_df = scored_df.groupBy(
        F.expr(f"int(least(floor(fraud_probability * {n_bins}), {n_bins - 1})) as bin"),
        F.col("isfraud").alias("actual_label"),
    ).agg(F.count("*").alias("n_rows"))
    bins_df = create_literal_df(
        scored_df.sparkSession,
        product(range(n_bins), (0, 1)),
        "bin int, actual_label int",
    )
    histogram_df = bins_df.join(counts_df, bins_df.columns, "left").fillna(
        {"n_rows": 0}
    )
    label_total = F.sum("n_rows").over(Window.partitionBy("actual_label"))
    return histogram_df.withColumn("label_share", F.try_divide("n_rows", label_total))


def weighted_loss(class_weights: tuple[float, float]) -> Column:
    """Return a weighted cross-entropy aggregate, computed from ``log_odds`` so that it stays finite at any score."""
    wrong_class_logit = F.expr("if(isfraud = 1, -log_odds, log_odds)")
    loss = F.greatest(wrong_class_logit, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_logit))
    )
    weight = F.when(F.col("isfraud") == 1, class_weights[1]).otherwise(class_weights[0])
    return F.try_divide(F.sum(weight * loss), F.sum(weight))


def compare_decisions(scored_df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Aggregate payments by label and prediction combination. ``flags`` maps output names to probability columns."""
    return scored_df.groupBy(
        "isfraud",
        *[predicted_fraud(column).alias(flag) for flag, column in flags.items()],
    ).agg(
        F.count("*").alias("n_rows"),
        total("transactionamt").alias("total_amount"),
        F.avg("degree").alias("avg_degree"),
    )
