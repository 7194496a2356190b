"""Size-bounded sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import materialize
from ringwatch.functions.randomness import SEED, lot
from ringwatch.llm.batches import TextFunction, with_text_udf_column
from ringwatch.operators.keyed import get_first_per_key


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used for evaluation; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def bottom_k_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``lot`` hash, including ties. ``df`` should be materialized.

    An ordered limit would send ``size`` rows from every partition to one task. Instead, the hashes are counted in 65
    log2 buckets, the cutoff is found among about ``size`` of them, and the rows are filtered without a shuffle.
    """
    log2_bucket = F.floor(F.log2(F.col("lot") + float(2**63) + 1))
    n_remaining = size
    for bucket, count in sorted(df.groupBy(log2_bucket).count().collect()):
        if count >= n_remaining:
            boundary_rows = (
                df.where(log2_bucket == bucket)
                .select("lot")
                .orderBy("lot")
                .take(n_remaining)
            )
            return df.where(
                F.col("lot") <= max((row.lot for row in boundary_rows), default=None)
            )
        n_remaining -= count
    return df


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: TextFunction,
    feature_type: str,
    max_examples: int,
) -> DataFrame:
    """Return ``(lot, label, features)`` for a uniform sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, or without a matching document, are ignored;
    conflicting labels resolve to 1. Duplicate ids yield one example. Ordering by ``lot`` gives a reproducible random
    order. Only the sampled ids are broadcast, and no text is shuffled.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = bottom_k_sample(
        materialize(matched_labels.withColumn("lot", lot(SEED, "doc_id"))), max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = with_text_udf_column(
        examples, "features", featurize, feature_type
    ).withColumn("version", F.xxhash64("text"))
    return get_first_per_key(featurized, ["lot"], ["version"]).select(
        "lot", "label", "features"
    )
