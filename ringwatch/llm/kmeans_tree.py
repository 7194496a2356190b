"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009).

Similarity is the inner product. A node's priority estimates the maximum similarity in its subtree: the inner product
with its centroid, plus the expected maximum of one normal sample per member, using the members' variance around that
centroid.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

BRANCHING_FACTOR = 16
# A node is split while it has more sample vectors than this.
LEAF_SIZE = 24
_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored in breadth-first order. Node n has the children ``range(first_child[n], first_child[n + 1])``.

    ``n_members`` holds each node's vector count, and ``variances`` its mean per-dimension variance around the centroid.
    """

    centroids: np.ndarray
    variances: np.ndarray
    n_members: np.ndarray
    first_child: list[int]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        seed: int,
        branching_factor: int = BRANCHING_FACTOR,
        leaf_size: int = LEAF_SIZE,
        max_nodes: float = math.inf,
    ) -> "KMeansTree":
        """Recursively split the sample with k-means. Identical vectors stay in one leaf, even beyond ``leaf_size``."""
        rng = np.random.default_rng(seed)
        nodes, centroids, variances, first_child = [np.arange(len(sample))], [], [], []
        for members in nodes:
            vectors = sample[members]
            centroids.append(vectors.mean(axis=0))
            variances.append(vectors.var(axis=0).mean())
            first_child.append(len(nodes))
            n_clusters = min(
                branching_factor,
                math.ceil(2 * len(members) / leaf_size),
                max_nodes - len(nodes),
            )
            if len(members) > leaf_size and n_clusters > 1:
                labels = _kmeans(vectors, n_clusters, rng)
                if len(unique_labels := np.unique(labels)) > 1:
                    nodes += [members[labels == label] for label in unique_labels]
        n_members = np.array([len(members) for members in nodes], float)
        return cls(
            np.array(centroids),
            np.array(variances),
            n_members,
            [*first_child, len(nodes)],
        )

    @cached_property
    def reach(self) -> np.ndarray:
        """Per node, the expected maximum offset of a member from the centroid, projected onto a unit vector."""
        return np.sqrt(2 * np.log(np.maximum(self.n_members, 1)) * self.variances)

    def grafted(
        self, subtrees: Mapping[int, "KMeansTree"], leaf_sizes: np.ndarray
    ) -> "KMeansTree":
        """Return a tree with the given leaves replaced by ``subtrees``.

        Each replaced leaf keeps its centroid, so the same vectors are routed to it. The trees were fitted at different
        sampling rates, so member counts are recomputed from the actual ``leaf_sizes``.
        """
        nodes = [(self, 0, 1.0)]
        centroids = []
        variances = []
        n_members = []
        first_child = []
        for tree, node, scale in nodes:
            centroids.append(tree.centroids[node])
            if tree is self and node in subtrees:
                tree, node, scale = (
                    subtrees[node],
                    0,
                    leaf_sizes[node] / subtrees[node].n_members[0],
                )
            variances.append(tree.variances[node])
            n_members.append(
                leaf_sizes[node] if tree is self else tree.n_members[node] * scale
            )
            first_child.append(len(nodes))
            nodes += [
                (tree, child, scale)
                for child in range(*tree.first_child[node : node + 2])
            ]
        first_child.append(len(nodes))
        for node in reversed(range(len(nodes))):
            if child_counts := n_members[first_child[node] : first_child[node + 1]]:
                n_members[node] = sum(child_counts)
        return KMeansTree(
            np.array(centroids),
            np.array(variances),
            np.array(n_members, float),
            first_child,
        )

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaf_ids[rows] = node
            else:
                labels = _nearest_centroids(vectors[rows], self.centroids[start:end])
                stack += [
                    (start + label, rows[labels == label])
                    for label in np.unique(labels).tolist()
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unexplored branches.

        Only a node's best unvisited child is queued. When it is popped, the next best sibling replaces it.
        """
        query_norm = np.linalg.norm(query)
        reach = self.reach
        first_child = self.first_child
        queue = [(0.0, 0, iter(()))]
        while queue:
            _, node, siblings = queue[0]
            if sibling := next(siblings, None):
                heapq.heapreplace(queue, (*sibling, siblings))
            else:
                heapq.heappop(queue)
            start = first_child[node]
            end = first_child[node + 1]
            if start == end:
                yield node
            else:
                neg_priorities = -(
                    self.centroids[start:end] @ query + query_norm * reach[start:end]
                )
                children = iter(
                    sorted(zip(neg_priorities.tolist(), range(start, end), strict=True))
                )
                heapq.heappush(queue, (*next(children), children))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return each vector's cluster label, using Lloyd's algorithm with k-means++ initialization."""
    seeds = []
    min_sq_distances = np.ones(len(vectors))
    while len(seeds) < k and 0 < min_sq_distances.sum() < np.inf:
        seeds.append(
            vectors[
                rng.choice(len(vectors), p=min_sq_distances / min_sq_distances.sum())
            ]
        )
        sq_distances = ((vectors - seeds[-1]) ** 2).sum(axis=1)
        min_sq_distances = (
            np.minimum(min_sq_distances, sq_distances)
            if len(seeds) > 1
            else sq_distances
        )
    labels = _nearest_centroids(vectors, np.array(seeds))
    for _ in range(_LLOYD_ITERATIONS):
        membership = (labels == np.unique(labels)[:, None]).astype(float)
        prev_labels = labels
        labels = _nearest_centroids(
            vectors, membership @ vectors / membership.sum(axis=1, keepdims=True)
        )
        if np.array_equal(prev_labels, labels):
            break
    return labels
