"""Exact top-k inner product search between two sets of non-negative sparse vectors, within a single task.

Both sets are indexed in trees whose nodes hold the coordinate-wise maximum of their descendants. The inner product of
two nodes is an upper bound for all their descendant pairs, so the node pair is pruned if it is below the lowest k-th
score among its queries (Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from ringwatch.llm.batches import counts_to_offsets, run_starts, runs
from ringwatch.llm.leaders import TopKAccumulator

FANOUT = 4
# Bounds for node pairs are computed in batches of about this many sparse entries.
_ENTRIES_PER_STEP = 50_000
_COORDINATE_BITS = 32


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in COO format, sorted by row. Every row from 0 to the last has at least one entry."""

    rows: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.rows)

    @cached_property
    def _starts(self) -> np.ndarray:
        return counts_to_offsets(self.sizes)[:-1]

    @cached_property
    def _cells(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.rows << _COORDINATE_BITS | self.coordinates), np.append(
            self.values, 0
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        entries = self._entries(rows)
        new_rows = np.arange(len(rows)).repeat(self.sizes[rows])
        return SparseRows(new_rows, self.coordinates[entries], self.values[entries])

    def likeness_order(self) -> np.ndarray:
        """Return row indices sorted by minimum coordinate, size and checksum.

        If common terms have the lowest coordinates, this groups the rows by language.
        """
        min_coordinate, checksum = (
            ufunc.reduceat(self.coordinates, self._starts)
            for ufunc in (np.minimum, np.add)
        )
        return np.lexsort((checksum, self.sizes, min_coordinate))

    def maxima(self) -> "SparseRows":
        """Return the coordinate-wise maximum of each group of :data:`FANOUT` consecutive rows."""
        keys = self.rows // FANOUT << _COORDINATE_BITS | self.coordinates
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        first_entries = order[starts]
        max_values = np.maximum.reduceat(self.values[order], starts)
        return SparseRows(
            self.rows[first_entries] // FANOUT,
            self.coordinates[first_entries],
            max_values,
        )

    def inner_products(
        self, rows: np.ndarray, other: "SparseRows", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the inner product of each of ``rows`` with the corresponding row in ``other_rows``."""
        entries = self._entries(rows)
        sizes = self.sizes[rows]
        index, values = other._cells
        positions = index.get_indexer(
            (other_rows << _COORDINATE_BITS).repeat(sizes) | self.coordinates[entries]
        )
        return np.add.reduceat(
            self.values[entries] * values[positions], counts_to_offsets(sizes)[:-1]
        )

    def _entries(self, rows: np.ndarray) -> np.ndarray:
        offsets = counts_to_offsets(self.sizes[rows])
        return np.arange(offsets[-1]) + (self._starts[rows] - offsets[:-1]).repeat(
            self.sizes[rows]
        )


@dataclass(frozen=True)
class MaximaTree:
    """``levels[0]`` holds the vectors, permuted by ``order`` to group similar ones. The last level is the root."""

    order: np.ndarray
    levels: list[SparseRows]

    @classmethod
    def over(cls, vectors: SparseRows) -> "MaximaTree":
        order = vectors.likeness_order()
        levels = [vectors.take(order)]
        while len(levels[-1].sizes) > 1:
            levels.append(levels[-1].maxima())
        return cls(order, levels)


def search(
    queries: MaximaTree,
    targets: MaximaTree,
    target_ids: np.ndarray,
    top_k: TopKAccumulator,
) -> int:
    """Update ``top_k`` with every positive score that may enter a query's top k. Return the number of pairs scored.

    The most promising node pairs are visited first, so the k-th scores rise early. The rest stay on the stack with
    their parents' bound and are pruned if it is too low by the time they are popped.
    """
    root, n_scored = np.zeros(1, np.int64), 0
    stack = [
        (
            len(queries.levels) - 1,
            root,
            len(targets.levels) - 1,
            root,
            root + np.iinfo(np.int64).max,
        )
    ]
    while stack:
        query_level, query_nodes, target_level, target_nodes, bounds = stack.pop()
        kth_scores = np.maximum(top_k.kth_scores[queries.order], 1)
        thresholds = np.minimum.reduceat(
            kth_scores, np.arange(0, len(kth_scores), FANOUT**query_level)
        )
        active = bounds >= thresholds[query_nodes]
        query_nodes = query_nodes[active]
        target_nodes = target_nodes[active]
        bounds = queries.levels[query_level].inner_products(
            query_nodes, targets.levels[target_level], target_nodes
        )
        if query_level == target_level == 0:
            top_k.offer(
                queries.order[query_nodes],
                target_ids[targets.order[target_nodes]],
                bounds,
            )
            n_scored += len(bounds)
            continue

        margins = bounds - thresholds[query_nodes]
        active = np.flatnonzero(margins >= 0)
        active = active[np.argsort(margins[active])]
        # A query node holds the union of its queries' terms, so its bound loosens quickly. Descend it one level ahead.
        if query_level and query_level + 1 >= target_level:
            query_level -= 1
            query_nodes, parents = _expand_children(
                query_nodes, active, queries.levels[query_level]
            )
            target_nodes = target_nodes[parents]
        else:
            target_level -= 1
            target_nodes, parents = _expand_children(
                target_nodes, active, targets.levels[target_level]
            )
            query_nodes = query_nodes[parents]
        for batch in runs(
            np.cumsum(queries.levels[query_level].sizes[query_nodes])
            // _ENTRIES_PER_STEP
        ):
            stack.append(
                (
                    query_level,
                    query_nodes[batch],
                    target_level,
                    target_nodes[batch],
                    bounds[parents[batch]],
                )
            )
    return n_scored


def _expand_children(
    nodes: np.ndarray, indices: np.ndarray, child_level: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the children of ``nodes[indices]`` and, for each child, its parent's index in ``nodes``."""
    children = (nodes[indices, None] * FANOUT + np.arange(FANOUT)).ravel()
    exists = children < len(child_level.sizes)
    return children[exists], indices.repeat(FANOUT)[exists]
