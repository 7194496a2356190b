"""Document quality classifier using gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringwatch.functions.vectors import lists_to_matrix, to_lists
from ringwatch.llm.batches import with_text_udf_column
from ringwatch.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from ringwatch.llm.examples import sample_labelled_examples
from ringwatch.llm.statistics import compute_text_statistics

MAX_EXAMPLES = 30_000
DEFAULT_SETTINGS = BoostingSettings()
# Each feature is a (numerator, denominator) pair of statistics. A denominator of None uses the raw value.
FEATURES = (
    ("n_words", None),
    ("n_words", "n_lines"),
    ("word_chars", "n_words"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_reused_words", "n_words"),
    ("n_paired_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_sentence_lines", "n_lines"),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> BoostedTrees:
    """Train on ``labels(doc_id, label)`` for at most ``max_examples`` documents; see :func:`sample_labelled_examples`.

    With single-class labels, every score is biased towards that class. With no labels, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(_build_feature_matrix(texts))

    examples = (
        sample_labelled_examples(
            docs, labels, extract_features, "array<double>", max_examples
        )
        .toArrow()
        .sort_by("lot")
    )
    features = lists_to_matrix(examples["features"]).reshape(
        len(examples), len(FEATURES)
    )
    return fit_boosted_trees(features, examples["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of good quality, in one pass without a shuffle.

    The score depends only on ``text``, so duplicate rows get the same score and ids may be null. Null text is scored
    as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_build_feature_matrix(texts)))

    return with_text_udf_column(docs, "score", score_batch, "double")


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    stats = compute_text_statistics(texts)
    return np.column_stack(
        [stats[numer] / np.maximum(stats.get(denom, 1), 1) for numer, denom in FEATURES]
    )
