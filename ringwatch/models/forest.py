"""Array-based decision forest with prediction and exact Shapley values."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1
_SMALL_TREE_NODES = 256
# Maximum row count for level-order traversal, and the approximate number of (node, row) pairs per batch.
_FEW_ROWS, _PAIRS_AT_ONCE = 300, 2**16

# After a split on a feature, a row is in one of three states: it failed an earlier condition on that feature, fails
# this one, or passes all of them. Per state, whether the row passes before and after the split:
_PASS_THROUGH_WEIGHTS = np.array([[0.0, 1.0, 1.0], [0.0, 0.0, 1.0]]).reshape(2, 1, 1, 3)


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree as per-node arrays, rooted at node 0. Methods take ``columns``, a features-by-rows matrix."""

    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    weight: np.ndarray
    fraud_share: np.ndarray

    @cached_property
    def _splits(self) -> list[np.ndarray]:
        """The internal nodes of each level, from the root down."""
        levels, level = [], np.zeros(1, np.intp)
        while (level := level[self.children[level, 0] != LEAF]).size:
            levels.append(level)
            level = self.children[level].ravel()
        return levels

    @property
    def depth(self) -> int:
        return len(self._splits)

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row. A row goes left if its value is at most the threshold."""
        if len(self.weight) <= _SMALL_TREE_NODES:
            return self._select_leaf(columns, 0)
        rows = np.arange(columns.shape[1])
        next_node = np.where(
            self.children == LEAF, np.arange(len(self.weight))[:, None], self.children
        ).ravel()
        offsets = self.feature * len(rows)
        node = np.zeros_like(rows)
        for _ in range(self.depth):
            node = next_node[
                2 * node + (columns.take(offsets[node] + rows) > self.threshold[node])
            ]
        return node

    def _select_leaf(self, columns: np.ndarray, node: int) -> np.ndarray:
        """Evaluate every split on all rows and select among uint8 leaf indices. Faster for small trees."""
        if self.children[node, 0] == LEAF:
            return np.array([node], np.uint8)
        left, right = (
            self._select_leaf(columns, child) for child in self.children[node]
        )
        goes_right = columns[self.feature[node]] > self.threshold[node]
        return left ^ ((left ^ right) * goes_right.view(np.uint8))

    def add_shapley_values(self, columns: np.ndarray, totals: np.ndarray) -> None:
        """Add each row's Shapley values in place to ``totals``, which has the same shape as ``columns``.

        If every feature is known with probability t, the probability that a row reaches a leaf is a product with one
        factor per feature on the path. A Shapley value is the integral over t of a feature's marginal effect (Owen,
        "Multilinear extensions of games", 1972). The integrand is a polynomial of degree less than the tree depth, so
        Gauss-Legendre quadrature is exact, and a single traversal yields all values.
        """
        if not self._splits:
            return
        ancestors = self._earlier_nodes()
        factors, coeffs = self._edge_tables(ancestors)
        if columns.shape[1] > _FEW_ROWS:
            self._walk_nodes(columns, totals, factors, coeffs)
            return
        factors *= np.where(self.children[:, 0] == LEAF, self.fraud_share, 1.0)[
            :, None, None
        ]
        batch_size = max(1, _PAIRS_AT_ONCE // len(self.weight))
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, columns.shape[1], batch_size)
        ):
            self._walk_levels(
                columns[:, rows], totals[:, rows], ancestors, factors, coeffs
            )

    def _walk_nodes(
        self,
        columns: np.ndarray,
        totals: np.ndarray,
        factors: np.ndarray,
        coeffs: np.ndarray,
    ) -> None:
        """Traverse the tree depth-first. Faster for many rows, because the arrays stay in the CPU cache."""
        children = self.children.tolist()
        all_rows = np.ones(columns.shape[1], bool)

        def visit_subtree(
            node: int, path_prob: np.ndarray, feature_masks: dict[int, np.ndarray]
        ) -> np.ndarray:
            if children[node][0] == LEAF:
                return path_prob * self.fraud_share[node]
            feature = self.feature[node]
            passed = feature_masks.get(feature, all_rows)
            passes_left = passed & (columns[feature] <= self.threshold[node])
            child_values = []
            for child, passes in zip(
                children[node], (passes_left, passed ^ passes_left), strict=True
            ):
                state = np.add(passed, passes, dtype=np.intp)
                child_prob = path_prob * factors[child].take(state, axis=1)
                child_values.append(
                    visit_subtree(child, child_prob, feature_masks | {feature: passes})
                )
                totals[feature] += np.einsum(
                    "qr,qr->r", child_values[-1], coeffs[child].take(state, axis=1)
                )
            return child_values[0] + child_values[1]

        visit_subtree(0, np.ones((factors.shape[1], columns.shape[1])), {})

    def _walk_levels(
        self,
        columns: np.ndarray,
        totals: np.ndarray,
        ancestors: np.ndarray,
        factors: np.ndarray,
        coeffs: np.ndarray,
    ) -> None:
        """Traverse the tree level by level. Faster for few rows. A leaf's ``factors`` must include its fraud share.

        Path probabilities (top-down) and subtree values (bottom-up) have the axes (split, side, quadrature point, row).
        """
        passes = np.ones((len(self.weight), columns.shape[1]), bool)
        levels = []
        path_prob = np.ones((1, factors.shape[1], columns.shape[1]))
        for splits in self._splits:
            children = self.children[splits]
            passed = passes[ancestors[splits], None]
            passes_left = (
                passed
                & (columns[self.feature[splits]] <= self.threshold[splits, None])[
                    :, None
                ]
            )
            passes[children] = child_passes = np.concatenate(
                [passes_left, passed ^ passes_left], axis=1
            )
            state = np.empty((*children.shape, 3, columns.shape[1]))
            state[:, :, 0], state[:, :, 1], state[:, :, 2] = (
                ~passed,
                passed ^ child_passes,
                child_passes,
            )
            child_prob = factors[children] @ state
            is_internal = self.children[children, 0] != LEAF
            child_prob *= path_prob[:, None]
            path_prob = child_prob[is_internal]
            levels.append((children, state, child_prob, is_internal))

        subtree_values, contributions = path_prob, []
        for children, state, child_values, is_internal in reversed(levels):
            child_values[is_internal] = subtree_values
            contributions.append(
                np.einsum(
                    "ncsr,ncsr->nr",
                    coeffs[children].swapaxes(2, 3) @ child_values,
                    state,
                )
            )
            subtree_values = child_values[:, 0] + child_values[:, 1]
        features, inverse = np.unique(
            self.feature[np.concatenate(self._splits[::-1])], return_inverse=True
        )
        bins = inverse[:, None] * columns.shape[1] + np.arange(columns.shape[1])
        totals[features] += np.bincount(
            bins.ravel(), np.concatenate(contributions).ravel()
        ).reshape(len(features), -1)

    def _earlier_nodes(self) -> np.ndarray:
        """Return each node's nearest ancestor (or itself) whose parent splits on the node's feature, else the root."""
        splits = np.concatenate(self._splits)
        node = np.arange(len(self.weight))
        parent, ancestors = np.zeros((2, len(node)), np.intp)
        parent[self.children[splits]] = splits[:, None]
        for _ in self._splits:
            ancestors = np.where(
                (ancestors == 0) & (self.feature[parent[node]] == self.feature),
                node,
                ancestors,
            )
            node = parent[node]
        return ancestors

    def _edge_tables(self, ancestors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two tables indexed by (node, quadrature point, row state): the path probability factor for entering
        the node, and the coefficient that attributes the node's subtree value to its parent's split feature.
        """
        # Fraction of training weight passing the path's splits on that feature, before and after the parent's split.
        covers = np.ones((2, len(self.weight), 1, 1))
        cover_before, cover_after = covers[:, :, 0, 0]
        for splits in self._splits:
            children = self.children[splits]
            cover_before[children] = cover_after[ancestors[splits], None]
            cover_after[children] = (
                cover_before[children]
                * self.weight[children]
                / self.weight[splits, None]
            )

        points, weights = np.polynomial.legendre.leggauss(max(1, (self.depth + 1) // 2))
        known_prob = (points[:, None] + 1) / 2
        factors = covers * (1 - known_prob) + _PASS_THROUGH_WEIGHTS * known_prob
        effects = (_PASS_THROUGH_WEIGHTS - covers) / factors
        # Attribute only the change in effect, so repeated splits on a feature count as a single Shapley player.
        return factors[1] / factors[0], weights[:, None] / 2 * (effects[1] - effects[0])


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble with its sorted split ``features``. Methods take rows-by-features matrices."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Forest":
        """Load a forest from a ``saved_forest`` table without creating a Python object per node."""
        table = table.sort_by("tree_id")
        names, left_children = (
            pc.list_flatten(table[column]) for column in ("split_feature", "left_child")
        )
        features = sorted(
            pc.unique(names.filter(pc.not_equal(left_children, LEAF))).to_pylist()
        )
        feature_array = pa.array(features, names.type)
        trees = []
        for row in range(len(table)):
            left, right, threshold, legit, fraud = (
                np.array(table[column][row].values)
                for column in (
                    "left_child",
                    "right_child",
                    "split_threshold",
                    "legit_weight",
                    "fraud_weight",
                )
            )
            feature_indices = pc.index_in(
                table["split_feature"][row].values, feature_array
            ).fill_null(0)
            trees.append(
                Tree(
                    children=np.column_stack([left, right]).astype(np.intp),
                    feature=np.array(feature_indices, np.intp),
                    threshold=threshold,
                    weight=legit + fraud,
                    fraud_share=fraud / (legit + fraud),
                )
            )
        return cls(tuple(features), tuple(trees))

    @property
    def base_value(self) -> float:
        """The fraud probability when no feature is known."""
        return float(np.mean([tree.fraud_share[0] for tree in self.trees]))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return each row's fraud probability: the fraud share of its leaf, averaged over all trees."""
        columns = np.ascontiguousarray(values.T)
        total = np.zeros(len(values))
        for tree in self.trees:
            total += tree.fraud_share.take(tree.leaves(columns))
        return total / len(self.trees)

    def shapley_values(self, values: np.ndarray) -> np.ndarray:
        """Return a Shapley value per row and feature. A row's values sum to its prediction minus the base value."""
        columns = np.ascontiguousarray(values.T)
        totals = np.zeros_like(columns)
        for tree in self.trees:
            tree.add_shapley_values(columns, totals)
        return totals.T / len(self.trees)
