"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

import string
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringwatch.llm.batches import (
    TokenizedTexts,
    segments_to_binary,
    extend_ngram_hashes,
    concat_bytes,
    counts_to_offsets,
    run_starts,
    split_words,
    iter_text_slices,
    with_text_udf_column,
)
from ringwatch.llm.examples import sample_labelled_examples
from ringwatch.llm.logistic import FtrlSettings, SparseLogisticModel, train_logistic

MAX_EXAMPLES = 10_000
DEFAULT_SETTINGS = FtrlSettings(
    alpha=3.0, l1=0.05, non_negative=True, max_p_value=0.001
)
# Maximum number of words between the two words of a skip-gram. All non-zero skips of a pair share one feature.
MAX_SKIP = 2
# Each word is also stemmed by truncating it to these lengths, so that its inflections share features.
STEM_LENGTHS = (4, 6)
# Texts are scored in sliding windows of this many words, with 50% overlap.
WINDOW_WORDS = 512


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: FtrlSettings = DEFAULT_SETTINGS,
) -> SparseLogisticModel:
    """Train on the full texts of a sample of ``labels(doc_id, label)``; see :func:`sample_labelled_examples`.

    The sample has at most ``max_examples`` documents and ``settings.max_entries`` features, which also bounds the
    model size. With single-class labels, all scores are biased towards that class; with no labels, they are 0.5.
    """
    return train_logistic(
        sample_labelled_examples(
            docs, labels, _build_feature_lists, "array<int>", max_examples
        ),
        settings,
    )


def score_toxicity(docs: DataFrame, model: SparseLogisticModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, in one pass without a shuffle.

    The score is the maximum over the text's windows, so a long text neither accumulates weak signals nor dilutes a
    single toxic sentence. It depends only on ``text``, ignoring case and ASCII punctuation, so duplicate rows get the
    same score and ids may be null. Null and empty texts get the model's base score.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = SparseLogisticModel(*model_bc.value)
        scores = np.empty(len(texts))
        for rows, text_slice in iter_text_slices(texts):
            scores[rows] = compute_max_window_scores(text_slice, local_model)
        return pa.array(scores)

    return with_text_udf_column(docs, "score", score_batch, "double")


def compute_max_window_scores(
    texts: pa.Array, model: SparseLogisticModel
) -> np.ndarray:
    """Return the maximum probability over each text's windows. Runs on executors."""
    words, positions, features = _extract_features(texts)
    stride = WINDOW_WORDS // 2
    has_weight = model.weighted(features)
    doc_indices = words.owners[positions[has_weight]]
    features = features[has_weight]
    window_offsets = counts_to_offsets(words.counts // stride + 2)
    window_ids = (
        window_offsets[doc_indices]
        + (positions[has_weight] - counts_to_offsets(words.counts)[doc_indices])
        // stride
    )
    scores = model.probability(
        np.concatenate([window_ids, window_ids + 1]),
        np.tile(features, 2),
        window_offsets[-1],
    )
    return np.maximum.reduceat(scores, window_offsets[:-1])


def _extract_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words, plus the start position and 32-bit hash of every unigram, stem, bigram and skip-gram."""
    punct_to_space = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    cleaned_bytes = np.frombuffer(
        concat_bytes(texts).tobytes().translate(punct_to_space), np.uint8
    )
    words = split_words(
        segments_to_binary(
            cleaned_bytes, counts_to_offsets(pc.binary_length(texts).to_numpy())
        ).view(pa.string())
    )
    words = replace(words, vocabulary=pc.utf8_lower(words.vocabulary))
    hashes = words.hashes()
    n_following = words.n_following()

    positions = [np.arange(len(hashes))]
    features = [hashes.astype(np.int32)]
    for length in STEM_LENGTHS:
        stems = replace(
            words, vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        positions.append(positions[0])
        features.append(stems.hashes().astype(np.int32))
    for skip in range(MAX_SKIP + 1):
        starts = np.flatnonzero(n_following > skip)
        positions.append(starts)
        features.append(
            extend_ngram_hashes(
                hashes[starts] + np.uint64(skip > 0), hashes[starts + skip + 1]
            ).astype(np.int32)
        )
    return words, np.concatenate(positions), np.concatenate(features)


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    """Return the distinct feature hashes of each text."""
    feature_lists = [pa.array([], pa.list_(pa.int32()))]
    for _, text_slice in iter_text_slices(texts):
        words, positions, features = _extract_features(text_slice)
        entries = np.sort(words.owners[positions] << 32 | features.view(np.uint32))
        entries = entries[run_starts(entries)]
        offsets = counts_to_offsets(
            np.bincount(entries >> 32, minlength=len(text_slice))
        )
        feature_lists.append(
            pa.ListArray.from_arrays(offsets.astype(np.int32), entries.astype(np.int32))
        )
    return pa.concat_arrays(feature_lists)
