"""Brute-force reference implementations for checking the library's algorithms on small inputs."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal, InvalidOperation
from functools import cache
from itertools import combinations

import numpy as np

from ringwatch.functions.csv_fields import MISSING_TOKENS
from ringwatch.operators.deliveries import Feed


def split_csv_line(line: str) -> list[str] | None:
    """Split a CSV line into fields character by character. Return None on an unclosed quote."""
    fields, pos = [], 0
    while pos <= len(line):
        field = ""
        if line[pos : pos + 1] == '"':
            pos += 1
            while line[pos : pos + 1] != '"' or line[pos : pos + 2] == '""':
                if pos >= len(line):
                    return None
                field += line[pos]
                pos += 2 if line[pos] == '"' else 1
            pos += 1
        rest = line[pos:].partition(",")[0]
        fields.append(field + rest)
        pos += len(rest) + 1
    return fields


def parse_value(text: str | None, data_type: str):
    """Parse a field as ``data_type``. Return None if it is missing or invalid for that type."""
    if text is None or data_type == "string":
        return text
    try:
        number = Decimal(text) if set(text) <= set("0123456789+-.eE") else None
    except InvalidOperation:
        return None
    if number is None:
        return None
    if data_type == "double":
        return float(number) if math.isfinite(float(number)) else None
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def validate_lines(lines: Iterable[Mapping], feed: Feed) -> list[dict]:
    """Return each data line of a feed with its ``status`` and, if accepted, its parsed ``record``."""
    lines = [line for line in lines if line["feed"] == feed.name]
    headers = {
        line["file_name"]: line["line_text"] for line in lines if line["line_no"] == 1
    }
    return [
        line | _validate_line(line["line_text"], headers.get(line["file_name"]), feed)
        for line in lines
        if line["line_no"] != 1
    ]


def _validate_line(text: str, header: str | None, feed: Feed) -> dict:
    if text in ("", header):
        return {"status": "skipped"}
    names = header is not None and split_csv_line(header.lower())
    fields = split_csv_line(text)
    if not names or fields is None or len(fields) != len(names):
        return {"status": "bad_shape"}
    raw_values = {
        name: field
        for name, field in zip(names, fields, strict=True)
        if field not in MISSING_TOKENS
    }
    record = {
        name: parse_value(raw_values.get(name), data_type)
        for name, data_type in (feed.core | feed.features).items()
    }
    has_parse_error = any(
        name in raw_values and record[name] is None for name in feed.core
    )
    if (
        has_parse_error
        or record["transactionid"] is None
        or record.get("isfraud") not in (0, 1, None)
    ):
        return {"status": "bad_value"}
    return {"status": "accepted", "record": record}


def get_latest_records(lines: Iterable[Mapping], feed: Feed) -> dict[int, dict]:
    """Return the cleaned record from the latest accepted line for each transaction ID."""
    validated = sorted(
        validate_lines(lines, feed),
        key=lambda line: (line["delivered_at"], line["file_name"], line["line_no"]),
    )
    records = {
        line["record"]["transactionid"]: line["record"]
        for line in validated
        if line["status"] == "accepted"
    }
    for record in records.values():
        for name in {
            "devicetype",
            "deviceinfo",
            "p_emaildomain",
            "r_emaildomain",
        } & set(record):
            text = "unknown" if record[name] is None else record[name]
            record[name] = text.lower() if "email" in name else text
        if "transactiondt" in record:
            record["transaction_day"] = (
                None
                if record["transactiondt"] is None
                else record["transactiondt"] // 86_400
            )
    return records


def build_adjacency(
    payments: Sequence[Mapping],
    entities: Sequence[str],
    window_days: int = 7,
    max_group_size: int = 50,
) -> dict:
    """Map each payment to its neighbours and the entities it shares with each of them."""
    groups = defaultdict(list)
    for row in payments:
        for entity in entities:
            if row.get(entity) is not None and row["transaction_day"] is not None:
                groups[
                    entity, row[entity], row["transaction_day"] // window_days
                ].append(row["transactionid"])
    neighbors = {row["transactionid"]: {} for row in payments}
    for (entity, *_), members in groups.items():
        for src, dst in combinations(
            members if len(members) <= max_group_size else [], 2
        ):
            neighbors[src].setdefault(dst, []).append(entity)
            neighbors[dst].setdefault(src, []).append(entity)
    return neighbors


def connected_components(neighbors: Mapping[int, Iterable[int]]) -> dict[int, set[int]]:
    component_by_node = {}
    for start in neighbors:
        component, frontier = set(), {start} - component_by_node.keys()
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - component
        component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def graph_features(neighbors: Mapping[int, Mapping]) -> list[dict]:
    rows = []
    for node, component in connected_components(neighbors).items():
        closes_triangle = [
            src in neighbors[dst] for src, dst in combinations(neighbors[node], 2)
        ]
        rows.append(
            {
                "transactionid": node,
                "degree": len(neighbors[node]),
                "clustering_coeff": (
                    sum(closes_triangle) / len(closes_triangle)
                    if closes_triangle
                    else 0.0
                ),
                "component_id": min(component),
                "component_size": len(component),
            }
        )
    return rows


def tree_expected_value(
    tree: Mapping, values: Mapping[str, float], coalition=None, node: int = 0
) -> float:
    """Return a tree's expected output given only the features in ``coalition`` (all features if None)."""
    legit = tree["legit_weight"]
    fraud = tree["fraud_weight"]
    left = tree["left_child"][node]
    right = tree["right_child"][node]
    feature = tree["split_feature"][node]
    if left == -1:
        return fraud[node] / (legit[node] + fraud[node])
    if coalition is None or feature in coalition:
        return tree_expected_value(
            tree,
            values,
            coalition,
            left if values.get(feature, 0) <= tree["split_threshold"][node] else right,
        )
    weighted_sum = sum(
        (legit[child] + fraud[child])
        * tree_expected_value(tree, values, coalition, child)
        for child in (left, right)
    )
    return weighted_sum / (legit[node] + fraud[node])


def forest_expected_value(
    trees: Sequence[Mapping], values: Mapping[str, float], coalition=None
) -> float:
    return sum(tree_expected_value(tree, values, coalition) for tree in trees) / len(
        trees
    )


def shapley_values(
    trees: Sequence[Mapping], values: Mapping[str, float]
) -> dict[str, float]:
    """Compute exact Shapley values as weighted marginal contributions over all subsets of the other features."""
    features = {
        feature for tree in trees for feature in tree["split_feature"] if feature
    }
    coalition_value = cache(
        lambda coalition: forest_expected_value(trees, values, coalition)
    )
    return {
        feature: sum(
            (
                coalition_value(frozenset(subset) | {feature})
                - coalition_value(frozenset(subset))
            )
            / math.comb(len(features) - 1, size)
            for size in range(len(features))
            for subset in combinations(features - {feature}, size)
        )
        / len(features)
        for feature in features
    }


def fit_sparse_ridge(
    inputs: np.ndarray, target: np.ndarray, weights: np.ndarray, n_features: int
) -> dict[int, float]:
    """Run forward selection, then ridge regression, both using the normal equations with an explicit intercept."""

    def fit(columns: list[int], penalty: float) -> tuple[float, np.ndarray]:
        design = np.column_stack([np.ones(len(target)), inputs[:, columns]])
        gram = design.T * weights @ design + np.diag([0.0] + [penalty] * len(columns))
        solution = np.linalg.solve(gram, design.T * weights @ target)
        return weights @ (design @ solution - target) ** 2, solution[1:]

    selected = []
    for _ in range(n_features):
        selected.append(
            min(
                set(range(inputs.shape[1])) - set(selected),
                key=lambda column: fit([*selected, column], 0)[0],
            )
        )
    return dict(zip(selected, fit(selected, 1)[1], strict=True))


def ranking_metrics(labels: Sequence[int], scores: Sequence[float]) -> dict:
    """Compute ROC AUC over all fraud/legitimate pairs and average precision over all fraud rows."""
    labels, scores = np.array(labels), np.round(scores, 9)
    fraud_scores = scores[labels == 1]
    legit_scores = scores[labels == 0]
    counts = {"n_rows": len(labels), "n_fraud": len(fraud_scores)}
    if not len(fraud_scores) or not len(legit_scores):
        return counts | {"roc_auc": None, "pr_auc": None}
    roc_auc = np.mean(
        (fraud_scores[:, None] > legit_scores)
        + (fraud_scores[:, None] == legit_scores) / 2
    )
    pr_auc = np.mean([labels[scores >= score].mean() for score in fraud_scores])
    return counts | {"roc_auc": float(roc_auc), "pr_auc": float(pr_auc)}


def network_log_odds(
    weights: Mapping,
    values: Mapping[int, Mapping],
    first_hop: Mapping,
    second_hop: Mapping,
) -> dict[int, float]:
    """Run the GNN node by node, averaging over ``first_hop`` for a scored node and ``second_hop`` for its neighbours."""
    inputs = {
        node: np.array([row.get(name, 0.0) for name in weights["input_names"]])
        for node, row in values.items()
    }

    def apply_layer(
        layer: int, self_vector: np.ndarray, neighbor_vectors: list[np.ndarray]
    ) -> np.ndarray:
        self_weight, neighbor_weight = (
            np.reshape(weights[f"{prefix}_{layer}"], (-1, len(self_vector)))
            for prefix in ("own", "neighbor")
        )
        mean = (
            np.mean(neighbor_vectors, axis=0)
            if neighbor_vectors
            else np.zeros(len(self_vector))
        )
        return np.maximum(
            self_weight @ self_vector
            + neighbor_weight @ mean
            + weights[f"bias_{layer}"],
            0,
        )

    def apply_first_layer(node: int, adjacency: Mapping) -> np.ndarray:
        return apply_layer(
            1, inputs[node], [inputs[neighbor] for neighbor in adjacency.get(node, ())]
        )

    neighbor_hidden = {node: apply_first_layer(node, second_hop) for node in inputs}
    log_odds = {}
    for node in inputs:
        hidden = apply_layer(
            2,
            apply_first_layer(node, first_hop),
            [neighbor_hidden[neighbor] for neighbor in first_hop.get(node, ())],
        )
        legit_logit, fraud_logit = (
            np.reshape(weights["head_weight"], (2, -1)) @ hidden + weights["head_bias"]
        )
        log_odds[node] = float(fraud_logit - legit_logit)
    return log_odds
