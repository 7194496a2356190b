"""Check node features of arbitrary graphs against a brute-force reference implementation."""

import random
from itertools import combinations

import pytest

from ringwatch import cli
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from tests import brute_force


def brute_force_topology(nodes, edges) -> list[dict]:
    adjacency = {node: set() for node, _ in nodes if node is not None}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            adjacency.setdefault(src, set()).add(dst)
            adjacency.setdefault(dst, set()).add(src)
    components = brute_force.connected_components(adjacency)
    rows = []
    for node, neighbours in adjacency.items():
        triangle_flags = [
            dst in adjacency[src] for src, dst in combinations(neighbours, 2)
        ]
        rows.append(
            {
                "id": node,
                "degree": len(neighbours),
                "n_triangles": sum(triangle_flags),
                "clustering_coeff": sum(triangle_flags) / max(len(triangle_flags), 1),
                "component_id": min(components[node]),
                "component_size": len(components[node]),
                "n_red": len(
                    neighbours & {node_id for node_id, is_red in nodes if is_red}
                ),
            }
        )
    return rows


def test_node_features_scale_to_wheel_graph_with_high_degree_hub(spark, tmp_path):
    n = 200_000
    spark.range(1, n + 1).selectExpr(
        f"stack(2, 0L, id, id, id % {n} + 1) as (src, dst)"
    ).write.parquet(f"{tmp_path}/e")
    spark.range(1).write.parquet(f"{tmp_path}/n")
    path_args = [
        "--nodes",
        f"{tmp_path}/n",
        "--edges",
        f"{tmp_path}/e",
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(["node-features", *path_args], spark) == 0
    node_counts_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .groupBy("degree", "n_triangles", "component_size")
        .count()
    )
    assert sorted(node_counts_df.collect()) == [(3, 2, n + 1, n), (n, n, n + 1, 1)]
