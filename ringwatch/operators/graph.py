"""The transaction graph and its features.

Every linking group is a clique, so the graph is fully described by each transaction's group memberships.
Transactions with identical memberships form an equivalence class, called a *cell*, and share the same degree,
triangle count and connected component. Features are computed per cell from group sizes; transaction pairs are
enumerated only when the edges themselves are requested.
"""

from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.execution import materialize
from ringwatch.functions.measures import fraud_amount, fraud_count, pair_count, total
from ringwatch.functions.wide import string_array_literal
from ringwatch.operators import linking
from ringwatch.operators.components import connected_components
from ringwatch.operators.keyed import skew_join_summary, combine_counts, spread
from ringwatch.operators.linking import DEFAULT_RULES, LinkRules

FEATURE_COLUMNS = (
    "transactionid",
    "degree",
    "clustering_coeff",
    "component_id",
    "component_size",
)


class TransactionGraph:
    """The graph defined by applying ``rules`` to ``keys``, the output of :func:`linking.with_link_keys`.

    Intermediate tables are materialized on first use and shared by all results. For large graphs, scale
    ``n_partitions`` with the transaction count to bound the data that each task sorts and aggregates.
    """

    def __init__(
        self,
        keys: DataFrame,
        rules: LinkRules = DEFAULT_RULES,
        n_partitions: int | None = None,
    ):
        self.keys = keys
        self.rules = rules
        self.n_partitions = n_partitions
        self.entities = sorted(linking.get_present_entities(keys, rules.entities))

    def nodes(self) -> DataFrame:
        return self.keys.selectExpr(
            "transactionid as id",
            "isfraud as is_fraud",
            "transactionamt as amt",
            "productcd as product_cd",
            "transaction_day as day",
            "time_bucket",
        )

    def edges(self) -> DataFrame:
        """Return ``(src, dst, shared, time_bucket)`` with ``src < dst``; ``shared`` lists the linking entities."""
        pairs = _build_group_pairs(self._placements.drop("sizes")).where(
            "one.transactionid < other.transactionid"
        )
        same_group = F.zip_with(
            "one.groups", "other.groups", lambda left, right: left == right
        )
        return pairs.select(
            F.col("one.transactionid").alias("src"),
            F.col("other.transactionid").alias("dst"),
            F.filter(
                string_array_literal(self.entities), lambda _, index: same_group[index]
            ).alias("shared"),
            "one.time_bucket",
        )

    def neighbor_lists(self) -> DataFrame:
        """Return each linked transaction's sorted adjacency list (``neighbors``), its ``anchor`` (the smallest ID in
        its first group), and the distinct ``anchors`` of the transaction and its neighbors.
        """
        group_window = Window.partitionBy("group_id", "slot")
        return (
            self._placements.selectExpr(
                "transactionid",
                "array_compact(groups)[0] as anchor",
                "posexplode(groups) as (slot, group_id)",
            )
            .where("group_id is not null")
            .withColumn("ids", F.collect_list("transactionid").over(group_window))
            .withColumn("anchors", F.collect_set("anchor").over(group_window))
            .groupBy("transactionid", "anchor")
            .agg(
                F.expr(
                    "sort_array(array_except(flatten(collect_list(ids)), array(transactionid))) as neighbors"
                ),
                F.expr("array_distinct(flatten(collect_list(anchors))) as anchors"),
            )
        )

    def with_degree(self) -> DataFrame:
        """Return ``keys`` with ``degree``, each transaction's number of distinct neighbors."""
        return self._per_payment(
            self._neighborhoods().select("groups", "degree")
        ).fillna({"degree": 0})

    @cached_property
    def linked_features(self) -> DataFrame:
        """Degree, triangle count and component of each transaction with at least one edge."""
        cells = self._with_component(self._neighborhoods())
        return self._linked(
            cells.select(
                "groups", "degree", "n_triangles", "component_id", "component_size"
            )
        )

    def with_features(self, transactions: DataFrame | None = None) -> DataFrame:
        """Add ``degree``, ``n_triangles``, ``clustering_coeff``, ``component_id`` and ``component_size``.

        The columns are added to ``keys`` by default, or to ``transactions``, which should cover the same
        transactions. ``component_id`` is the smallest transactionid in the component.
        """
        features = self.linked_features.hint("merge")
        joined = (self.keys if transactions is None else transactions).join(
            features, "transactionid", "left"
        )
        return joined.fillna(
            {"degree": 0, "n_triangles": 0, "component_size": 1}
        ).withColumns(
            {
                "component_id": F.coalesce("component_id", "transactionid"),
                "clustering_coeff": F.coalesce(
                    F.try_divide("n_triangles", pair_count("degree")), F.lit(0.0)
                ),
            }
        )

    def summary(self) -> DataFrame:
        """Return one row with counts of nodes, edges, multi-entity edges, isolated nodes and skipped hub groups."""
        link_counts = self._neighborhoods().agg(
            F.expr("sum(cell_size * degree) div 2 as n_edges"),
            F.expr("sum(cell_size * double_degree) div 2 as n_double_edges"),
            F.sum("cell_size").alias("n_linked"),
        )
        node_count = self.keys.agg(F.count("*").alias("n_nodes"))
        hub_count = linking.get_hub_groups(self.keys, self.rules).agg(
            F.count("*").alias("n_skipped_groups")
        )
        return combine_counts(node_count, link_counts, hub_count).selectExpr(
            "n_nodes",
            "n_edges",
            "n_double_edges",
            "n_nodes - n_linked as n_isolated",
            "n_skipped_groups",
        )

    def fraud_rings(self, min_frauds: int = 2) -> DataFrame:
        """Return one row per component of linked transactions with at least ``min_frauds`` labeled as fraud."""
        members = self._per_payment(
            self._with_component(self._cells).select("groups", "component_id"), "inner"
        )
        return (
            members.groupBy(F.col("component_id").alias("ring_id"), "time_bucket")
            .agg(
                F.count("*").alias("n_transactions"),
                fraud_count().alias("n_fraud"),
                (fraud_count() / F.count("*")).alias("fraud_share"),
                F.count_distinct("card1").alias("n_cards"),
                F.count_distinct("device_key").alias("n_devices"),
                fraud_amount().alias("fraud_amount"),
            )
            .where(F.col("n_fraud") >= min_frauds)
        )

    def component_profiles(self) -> DataFrame:
        """Return each transaction with its component's smallest ID, size, span in days and fraud count."""
        with_components = self._per_payment(
            self._with_component(self._cells).select("groups", "component_id")
        )
        first_id_sql = "coalesce(component_id, transactionid) as first_transactionid"
        members = materialize(
            with_components.selectExpr(
                "transactionid", first_id_sql, "transaction_day", "isfraud"
            )
        )
        profiles = members.groupBy("first_transactionid").agg(
            F.count("*").alias("component_size"),
            (F.max("transaction_day") - F.min("transaction_day")).alias("span_days"),
            fraud_count().alias("n_fraud"),
        )
        joined = skew_join_summary(
            members, profiles, ["first_transactionid"], "component_size"
        )
        return joined.select("transactionid", *profiles.columns)

    @cached_property
    def _placements(self) -> DataFrame:
        """Group IDs and sizes per linked transaction, as arrays indexed by entity with null where it has no group."""
        keys = self.keys
        if self.n_partitions:
            keys = materialize(
                keys.select(
                    *dict.fromkeys(["transactionid", "time_bucket", *self.entities])
                )
            )
        members = linking.get_linking_members(
            keys,
            self.entities,
            self.rules.max_group_size,
            n_partitions=self.n_partitions,
        )
        repartitioned = self._dealt(members, "transactionid")

        def pivot_by_entity(column: str) -> Column:
            values = [
                F.max(F.when(F.col("entity") == entity, F.col(column)))
                for entity in self.entities
            ]
            return F.array(*values).cast("array<bigint>")

        return materialize(
            repartitioned.groupBy("transactionid", "time_bucket").agg(
                pivot_by_entity("group_id").alias("groups"),
                pivot_by_entity("group_size").alias("sizes"),
            )
        )

    @cached_property
    def _cells(self) -> DataFrame:
        return (
            self._dealt(self._placements, "groups")
            .groupBy("groups", "sizes", "time_bucket")
            .agg(
                F.count("*").alias("cell_size"),
                F.min("transactionid").alias("first_id"),
            )
        )

    def _dealt(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key``, assuming the group size limit bounds the number of rows per key."""
        return spread(df, [key], self.n_partitions)

    def _linked(self, cell_features: DataFrame) -> DataFrame:
        members = self._dealt(
            self._placements.select("transactionid", "groups"), "groups"
        )
        return members.join(cell_features.hint("merge"), "groups").drop("groups")

    def _per_payment(self, cell_features: DataFrame, how: str = "left") -> DataFrame:
        return self.keys.join(
            self._linked(cell_features).hint("merge"), "transactionid", how
        )

    def _with_component(self, cells: DataFrame) -> DataFrame:
        """Add each cell's connected component, using groups as vertices and cells in multiple groups as edges."""
        endpoints = self._cells.selectExpr(
            "*", "posexplode(array_distinct(array_compact(groups))) as (place, b)"
        )
        edges = endpoints.selectExpr(
            "array_min(groups) as a",
            "b",
            "if(place = 0, cell_size, 0) as size",
            "first_id as label",
        )
        components = connected_components(edges).hint("merge")
        return self._dealt(
            cells.withColumn("vertex", F.array_min("groups")), "vertex"
        ).join(components, "vertex")

    def _neighborhoods(self) -> DataFrame:
        """Return cells with ``degree``, ``n_triangles`` and ``double_degree`` (neighbors sharing multiple groups).

        A transaction's closed neighborhood (itself and its neighbors) has ``reach`` nodes and ``links`` edges. Each
        of those edges that is not incident to the transaction closes one of its triangles.
        """
        if len(self.entities) <= 2:
            cells = _compute_two_clique_neighborhoods(self._cells)
        else:
            cells = _compute_multi_clique_neighborhoods(self._cells, len(self.entities))
        counts = {
            "degree": F.expr("reach - 1"),
            "n_triangles": F.expr("links - (reach - 1)"),
        }
        return cells.withColumns(counts).drop("reach", "links", "sizes")


def degree_by_class(transactions: DataFrame) -> DataFrame:
    """Summarize ``degree`` by label. A higher mean degree for fraud indicates that the links carry signal."""
    return (
        transactions.where("isfraud is not null")
        .groupBy("isfraud")
        .agg(
            F.count("*").alias("n_transactions"),
            F.expr("count_if(degree = 0) as n_isolated"),
            F.avg("degree").alias("avg_degree"),
            F.max("degree").alias("max_degree"),
        )
    )


def _build_group_pairs(df: DataFrame) -> DataFrame:
    """Self-join to get every ordered pair of rows that share a linking group, aliased ``one`` and ``other``.

    The group size limit bounds the join fan-out. Each pair is kept only for its first shared group, which
    deduplicates the pairs without shuffling them.
    """
    members = df.select("*", F.posexplode("groups").alias("slot", "group_id")).where(
        "group_id is not null"
    )
    pairs = members.alias("one").join(
        members.hint("merge").alias("other"), ["slot", "group_id"]
    )
    return pairs.where(
        "not exists(sequence(0, slot), s -> s < slot and (one.groups[s] = other.groups[s]) is true)"
    )


def _compute_two_clique_neighborhoods(cells: DataFrame) -> DataFrame:
    """Count neighborhood nodes and edges in closed form for up to two entities.

    A cell's two groups intersect only in that cell and have no other edges between them.
    """
    with_overlap = cells.withColumns(
        {
            "size_1": F.expr("coalesce(get(sizes, 0), 0)"),
            "size_2": F.expr("coalesce(get(sizes, 1), 0)"),
            "overlap": F.expr(
                "if(get(sizes, 0) + get(sizes, 1) is null, 0, cell_size)"
            ),
        }
    )
    return with_overlap.withColumns(
        {
            "reach": F.expr("size_1 + size_2 - overlap"),
            "links": pair_count("size_1")
            + pair_count("size_2")
            - pair_count("overlap"),
            "double_degree": F.expr("greatest(overlap - 1, 0)"),
        }
    ).drop("size_1", "size_2", "overlap")


def _compute_multi_clique_neighborhoods(cells: DataFrame, n_entities: int) -> DataFrame:
    """Count neighborhood nodes and edges for three or more entities.

    Two neighbors may also be linked by a group that the cell is not in, so edges are counted by inclusion-exclusion:
    pairs that match on one entity, minus those that match on two, plus those that match on three, and so on.
    """
    cell_pairs = _build_group_pairs(cells.select("groups", "cell_size"))
    neighbors = cell_pairs.selectExpr(
        "one.groups", "other.groups as theirs", "other.cell_size as n"
    ).repartition("groups")
    entity_indices = range(n_entities)
    subset_structs = [
        f"struct({len(subset)} as n_slots, "
        f"array({', '.join(f'theirs[{i}]' if i in subset else 'null' for i in entity_indices)}) as agreed)"
        for size in range(1, n_entities + 1)
        for subset in combinations(entity_indices, size)
    ]
    n_shared = " + ".join(
        f"int((groups[{i}] = theirs[{i}]) is true)" for i in entity_indices
    )
    # A neighbor in k groups appears in 2^k - 1 subsets whose signs sum to 1, so it is counted exactly once.
    sign = F.expr("if(n_slots % 2 = 1, 1, -1)")
    counts = (
        neighbors.selectExpr(
            "groups",
            "n",
            f"{n_shared} > 1 as is_double",
            f"inline(array({', '.join(subset_structs)}))",
        )
        .where(
            " + ".join(f"int(agreed[{i}] is not null)" for i in entity_indices)
            + " = n_slots"
        )
        .groupBy("groups", "n_slots", "agreed")
        .agg(
            F.sum("n").alias("n"),
            total(F.expr("if(is_double, n, 0)")).alias("n_double"),
        )
        .groupBy("groups")
        .agg(
            F.sum(sign * F.col("n")).alias("reach"),
            F.sum(sign * pair_count("n")).alias("links"),
            F.greatest(F.sum(sign * F.col("n_double")) - 1, F.lit(0)).alias(
                "double_degree"
            ),
        )
    )
    return cells.join(counts, "groups")
