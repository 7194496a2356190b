"""A forest of random-projection spill trees that assigns similar unit vectors to the same leaves.

Each node splits on a random hyperplane, and vectors close to it go to both children. Text embeddings share a common
direction, so hyperplanes through the origin would give unbalanced splits. They therefore pass through a *centre*
between the origin and the mean, and the probability of separating two vectors depends only on their angle after
centring. Projection directions are derived from the seed, so trees are never stored and any task can traverse any tree.
"""

import math
from dataclasses import dataclass

import numpy as np

# Projections of a unit vector are standard normal, so this margin spills 8% of vectors to both children at each split.
SPILL_MARGIN = 0.1
MIN_DEPTH, MAX_DEPTH = 2, 32
MIN_TREES = 4
# Candidate centres as fractions of the mean vector, and the minimum sample size for estimating that mean.
CENTRE_SHIFTS = (0.0, 0.5, 0.7, 0.85, 0.95)
MIN_CENTRED = 100
# Minimum number of sample vectors around one vector to count as a dense cluster of near duplicates.
MIN_DENSE_CLUSTER_SIZE = 8
NO_DENSE_CLUSTER = 0
_DIRECTIONS_PER_LEVEL = 16
_REPLICATION_PER_SPLIT = 1 + math.erf(SPILL_MARGIN / math.sqrt(2))


@dataclass(frozen=True)
class ProjectionForest:
    """Forest parameters, with the ``centres`` and dense-cluster ``pivots`` keyed by vector dimension."""

    cosine: float
    n_trees: int
    depth: int
    centres: dict[int, np.ndarray]
    pivots: dict[int, np.ndarray]
    seed: int

    def passes(self, max_leaves: int) -> list[range]:
        """Split the trees into non-empty batches, in each of which a vector reaches up to about ``max_leaves`` leaves."""
        batch_size = max(int(max_leaves / _REPLICATION_PER_SPLIT**self.depth), 1)
        return [
            range(start, min(start + batch_size, self.n_trees))
            for start in range(0, self.n_trees, batch_size)
        ]

    def leaves(
        self, vectors: np.ndarray, trees: range | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and leaf ids of all leaf assignments in ``trees`` (default: all), sorted by row.

        Leaf ids encode the dimension, tree and path in that order, so vectors of different dimensions share no leaf.
        """
        normalized = _centre_and_normalize(self.centres, vectors)[0]
        assignments = [
            self._walk(normalized, tree) for tree in trees or range(self.n_trees)
        ]
        rows, leaves = map(np.concatenate, zip(*assignments, strict=True))
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]

    def first_meetings(
        self, vectors: np.ndarray, pairs: np.ndarray, leaf: int
    ) -> np.ndarray:
        """Deduplicate candidate ``pairs`` across leaves by keeping those that share no leaf before ``leaf``.

        Traversal stops once no pairs remain, and a pair that collides in many trees is usually dropped in an early one.
        """
        normalized = _centre_and_normalize(self.centres, vectors)[0]
        for tree in range((leaf >> self.depth) % self.n_trees + 1):
            if not pairs.size:
                break
            is_paired = np.bincount(pairs.ravel(), minlength=len(vectors)) > 0
            rows, leaves = self._walk(normalized[is_paired], tree)
            earlier_leaves, columns = np.unique(
                leaves[leaves < leaf], return_inverse=True
            )
            membership = np.zeros((is_paired.sum(), len(earlier_leaves)), np.float32)
            membership[rows[leaves < leaf], columns] = 1
            left, right = (np.cumsum(is_paired) - 1)[pairs]
            pairs = pairs[:, (membership @ membership.T)[left, right] == 0]
        return pairs

    def crowds(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dense cluster id, or ``NO_DENSE_CLUSTER``.

        Members lie within half the threshold angle of one pivot, so every pair of them meets the cosine threshold.
        """
        pivots = self.pivots.get(vectors.shape[1], ())
        if not len(pivots):
            return np.full(len(vectors), NO_DENSE_CLUSTER)
        first_id = 1 + sum(
            len(dim_pivots)
            for dim, dim_pivots in self.pivots.items()
            if dim < vectors.shape[1]
        )
        is_near = vectors @ pivots.T >= _dense_cluster_threshold(self.cosine)
        return np.where(
            is_near.any(axis=1), first_id + is_near.argmax(axis=1), NO_DENSE_CLUSTER
        )

    def _walk(self, normalized: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        n_rows, dim = normalized.shape
        rows = np.arange(n_rows)
        paths = np.zeros(n_rows, np.int64)
        rng = np.random.default_rng([self.seed, dim, tree])
        for _ in range(self.depth):
            projections = normalized @ rng.standard_normal((dim, _DIRECTIONS_PER_LEVEL))
            split_values = projections[rows, paths % _DIRECTIONS_PER_LEVEL]
            left = split_values <= SPILL_MARGIN
            right = split_values >= -SPILL_MARGIN
            rows = np.concatenate([rows[left], rows[right]])
            paths = np.concatenate([2 * paths[left], 2 * paths[right] + 1])
        return rows, paths + np.int64((dim * self.n_trees + tree) << self.depth)


def fit_forest(
    samples: list[np.ndarray],
    n_vectors: int,
    cosine: float,
    recall: float,
    leaf_size: int,
    seed: int,
) -> ProjectionForest:
    """Fit the lowest-cost forest for ``n_vectors`` vectors from ``samples``, one matrix of unit vectors per dimension.

    A centre closer to the mean separates unrelated vectors sooner, but also similar ones, so several are evaluated.
    Depth increases at most until a vector shares its leaf with about ``leaf_size`` dissimilar vectors before spill,
    and one leaf assignment is assumed to cost that many comparisons. The number of trees is chosen to reach ``recall``
    for pairs with a similarity of exactly ``cosine``; recall is higher for more similar pairs.
    """
    n_sampled = max(sum(map(len, samples)), 1)
    means = {
        sample.shape[1]: sample.mean(axis=0)
        for sample in samples
        if len(sample) >= MIN_CENTRED
    }
    dissimilar = [np.triu(sample @ sample.T < cosine, 1) for sample in samples]
    candidates = []
    for shift in CENTRE_SHIFTS:
        centres = {dim: shift * mean for dim, mean in means.items()}
        centred = [_centre_and_normalize(centres, sample) for sample in samples]
        cosines = [
            (vectors @ vectors.T)[mask]
            for (vectors, _), mask in zip(centred, dissimilar, strict=True)
        ]
        counts, edges = np.histogram(np.concatenate([[], *cosines]), 200, (-1, 1))
        p_same_side = 1 - np.arccos(edges[:-1]) / math.pi
        # The closer a similar pair is to the centre, the larger its angle after centring.
        distances = np.concatenate(
            [distances for _, distances in centred] or [np.ones(1)]
        )
        p_collision = 1 - _split_probabilities(
            np.maximum(1 - (1 - cosine) / distances**2, -1)
        )
        for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
            n_trees = _min_trees_for_recall(p_collision**depth, recall)
            replication = _REPLICATION_PER_SPLIT**depth
            n_collisions = n_vectors * 2 * (counts @ p_same_side**depth) / n_sampled**2
            candidates.append(
                (
                    n_trees * replication * (leaf_size + n_collisions * replication),
                    n_trees,
                    depth,
                    centres,
                )
            )
            if n_collisions <= leaf_size:
                break
    _, n_trees, depth, centres = min(candidates, key=lambda candidate: candidate[0])
    pivots = {sample.shape[1]: _select_pivots(sample, cosine) for sample in samples}
    return ProjectionForest(cosine, n_trees, depth, centres, pivots, seed)


def _centre_and_normalize(
    centres: dict[int, np.ndarray], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's unit direction and distance from the centre for its dimension (default: the origin)."""
    offsets = vectors - centres.get(vectors.shape[1], 0.0)
    distances = np.linalg.norm(offsets, axis=1)
    return offsets / distances[:, None], distances


def _split_probabilities(cosines: np.ndarray) -> np.ndarray:
    """Return, for each cosine, the probability that a random hyperplane separates a pair beyond the spill margin."""
    angles = np.arccos(cosines)
    # The hyperplane cuts the angle at a random point; both vectors clear the margin if its normal is long enough.
    min_angles = np.maximum(np.outer(angles / 2, (np.arange(200) + 0.5) / 200), 1e-9)
    return (
        angles
        / math.pi
        * np.exp(-((SPILL_MARGIN / np.sin(min_angles)) ** 2) / 2).mean(axis=1)
    )


def _min_trees_for_recall(p_collision: np.ndarray, recall: float) -> int:
    """Binary search for the fewest trees that reach ``recall``, given each pair's per-tree collision probability."""
    log_p_miss = np.log1p(-np.clip(p_collision, 1e-15, 1 - 1e-12))
    low = MIN_TREES - 1
    high = max(math.ceil(math.log1p(-recall) / log_p_miss.max()), MIN_TREES)
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high) if np.exp(mid * log_p_miss).mean() > 1 - recall else (low, mid)
        )
    return high


def _dense_cluster_threshold(cosine: float) -> float:
    return math.sqrt((1 + cosine) / 2) + 1e-9


def _select_pivots(sample: np.ndarray, cosine: float) -> np.ndarray:
    is_near = sample @ sample.T >= _dense_cluster_threshold(cosine)
    unassigned = np.ones(len(sample), bool)
    pivots = []
    for row in np.argsort(-is_near.sum(axis=1), kind="stable"):
        if (members := is_near[row] & unassigned).sum() >= MIN_DENSE_CLUSTER_SIZE:
            member_sum = sample[members].sum(axis=0)
            pivots.append(member_sum / np.linalg.norm(member_sum))
            unassigned &= sample @ pivots[-1] < _dense_cluster_threshold(cosine)
    return np.array(pivots)
