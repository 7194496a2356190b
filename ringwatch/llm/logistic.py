"""Sparse logistic regression on hashed binary features.

Trained with FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013): every feature
has its own learning rate, and the L1 penalty keeps most weights at exactly zero.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import ScratchDir
from ringwatch.llm.batches import counts_to_offsets, run_starts

_HASH_FILTER_MASK = 2**20 - 1
_ROWS_PER_CHUNK = 256


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def smoothed_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL-proximal training.

    Attributes:
        alpha, beta: The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Regularization strengths, applied per pass over the examples.
        n_passes: Number of passes over the examples, in mini-batches of ``batch_size``.
        min_examples: Drop features that occur in fewer examples. Only positive examples count if ``non_negative``.
        non_negative: Constrain weights to be non-negative, so that padding an input cannot lower its score.
        max_p_value: If set, keep only features whose over-representation in positive examples has at most this
            p-value. Without this test, the model uses rare features to memorize individual examples.
        max_entries: Limit on the total feature count across all examples. Examples beyond it are not sampled.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    n_passes: int = 20
    batch_size: int = 32
    min_examples: int = 3
    non_negative: bool = False
    max_p_value: float | None = None
    max_entries: int = 16_000_000


@dataclass(frozen=True)
class SparseLogisticModel:
    """A logistic model that stores only non-zero weights, keyed by sorted 32-bit feature hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def weighted(self, features: np.ndarray) -> np.ndarray:
        """Return the indices of the ``features`` that have a non-zero weight."""
        return _lookup_features(self.features, features)[0]

    def probability(
        self, row_ids: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict each row's probability from parallel ``row_ids`` and ``features``. Duplicate pairs count once."""
        hits, slots = _lookup_features(self.features, features)
        row_ids, slots = np.divmod(
            np.unique(row_ids[hits] * len(self.features) + slots),
            max(len(self.features), 1),
        )
        return sigmoid(self.bias + np.bincount(row_ids, self.weights[slots], n_rows))


def train_logistic(
    examples_df: DataFrame, settings: FtrlSettings
) -> SparseLogisticModel:
    """Train on ``examples_df(lot, label, features)``, which needs a bounded row count and distinct hashes per row."""
    with ScratchDir(examples_df.sparkSession) as scratch:
        staged_df = scratch.table(
            examples_df.withColumn("n_entries", F.size("features"))
        )
        sizes = staged_df.select("lot", "n_entries").toArrow().sort_by("lot")
        over_limit = (
            np.cumsum(sizes["n_entries"].to_numpy(), dtype=np.int64)
            > settings.max_entries
        )
        if over_limit.any():
            staged_df = staged_df.where(
                F.col("lot") < sizes["lot"][over_limit.argmax()].as_py()
            )
        return fit_ftrl(staged_df.toArrow(), settings)


def fit_ftrl(examples: pa.Table, settings: FtrlSettings) -> SparseLogisticModel:
    """Run mini-batch FTRL-proximal over examples ordered by ``lot``. With no examples, the model predicts 0.5."""
    labels = examples["label"].to_numpy()
    rows = [row.values.to_numpy() for row in examples["features"]]
    vocab = _find_frequent_features(
        list(compress(rows, labels)) if settings.non_negative else rows,
        settings.min_examples,
    )
    if settings.max_p_value is not None and len(vocab):
        vocab = vocab[_label_skew_p_values(rows, labels, vocab) <= settings.max_p_value]
    order = np.argsort(examples["lot"].to_numpy())
    bounds = [*range(0, len(rows), settings.batch_size), len(rows)]
    batches = [
        _MiniBatch([rows[i] for i in order[a:b]], labels[order[a:b]], vocab)
        for a, b in pairwise(bounds)
    ]

    # The last slot holds the bias, which starts at the class prior and is not regularized.
    prior = smoothed_log_odds(labels)
    neg_z, grad_norms = np.zeros((2, len(vocab) + 1))

    def compute_weights(slots: np.ndarray, epoch: int) -> np.ndarray:
        slot_neg_z = neg_z[slots]
        inverse_lr = (settings.beta + grad_norms[slots]) / settings.alpha
        lower_bound = -np.inf if settings.non_negative else -settings.l1 * epoch
        weights = (
            slot_neg_z - np.clip(slot_neg_z, lower_bound, settings.l1 * epoch)
        ) / (inverse_lr + settings.l2 * epoch)
        weights[-1] = slot_neg_z[-1] / inverse_lr[-1]
        return weights

    for epoch in range(1, settings.n_passes + 1):
        for batch in batches:
            weights = compute_weights(batch.slots, epoch)
            gradient = batch.gradient(weights, prior)
            old_norms = grad_norms[batch.slots]
            new_norms = np.sqrt(old_norms**2 + gradient**2)
            neg_z[batch.slots] += (
                new_norms - old_norms
            ) / settings.alpha * weights - gradient
            grad_norms[batch.slots] = new_norms

    weights = compute_weights(np.arange(len(neg_z)), settings.n_passes)
    nonzero = np.flatnonzero(weights[:-1])
    return SparseLogisticModel(
        vocab[nonzero], weights[nonzero], float(prior + weights[-1])
    )


class _MiniBatch:
    """A sparse mini-batch. Its entries index into ``slots``, the weight indices of its features and of the bias."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, vocab: np.ndarray):
        hits, slots = _lookup_features(vocab, np.concatenate(rows))
        slots, entries = np.unique(slots, return_inverse=True)
        self.slots = np.append(slots, len(vocab)).astype(np.int32)
        self._entries = entries.astype(np.min_scalar_type(len(slots)))
        self._sizes = np.diff(
            np.searchsorted(
                hits, counts_to_offsets(np.array([len(row) for row in rows]))
            )
        )
        self._labels = labels

    def gradient(self, weights: np.ndarray, prior: float) -> np.ndarray:
        row_ids = np.repeat(np.arange(len(self._labels)), self._sizes)
        margins = (
            prior
            + weights[-1]
            + np.bincount(row_ids, weights[self._entries], len(self._labels))
        )
        errors = sigmoid(margins) - self._labels
        return np.append(
            np.bincount(self._entries, errors[row_ids], len(weights) - 1), errors.sum()
        )


def _find_frequent_features(rows: list[np.ndarray], min_rows: int) -> np.ndarray:
    """Return the sorted features that occur in at least ``min_rows`` rows."""
    entries = np.concatenate([np.empty(0, np.int32), *rows])
    entries.sort()
    shifted = entries[min_rows - 1 :]
    frequent = shifted[shifted == entries[: len(shifted)]]
    return frequent[run_starts(frequent)]


def _label_skew_p_values(
    rows: list[np.ndarray], labels: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return a Chernoff bound on the p-value of each feature's positive rate, given the rate over all entries."""
    counts = np.zeros((2, len(features)))
    totals = np.ones(2)
    for label in (0, 1):
        class_rows = list(compress(rows, labels == label))
        for start in range(0, len(class_rows), _ROWS_PER_CHUNK):
            entries = np.concatenate(class_rows[start : start + _ROWS_PER_CHUNK])
            counts[label] += np.bincount(
                _lookup_features(features, entries)[1], minlength=len(features)
            )
            totals[label] += len(entries)
    expected = counts.sum(axis=0) * (totals / totals.sum())[:, None]
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    return np.where(counts[1] > expected[1], np.exp(-log_likelihood_ratio), 1.0)


def _lookup_features(
    vocab: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``features`` present in the sorted ``vocab``, and their indices in ``vocab``."""
    hash_filter = np.zeros(_HASH_FILTER_MASK + 1, bool)
    hash_filter[vocab & _HASH_FILTER_MASK] = True
    candidates = np.flatnonzero(hash_filter[features & _HASH_FILTER_MASK])
    slots = np.searchsorted(vocab, features[candidates]).clip(max=len(vocab) - 1)
    is_match = vocab[slots] == features[candidates]
    return candidates[is_match], slots[is_match]
