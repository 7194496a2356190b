"""Incrementally update the transaction graph as payments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import materialize
from ringwatch.operators import cleaning, linking
from ringwatch.operators.keyed import union_all
from ringwatch.operators.linking import DEFAULT_RULES, GROUP_KEY, LinkRules
from ringwatch.sources.warehouse import Table, Warehouse
from ringwatch.streaming.base import StreamJob, build_key_filter

LINKED_PAYMENTS = Table("linked_payments", "stream edges", period="time_bucket")
# Groups within the size limit store all their members. Larger groups (hubs) are truncated to limit + 1 members.
LINK_GROUPS = Table("link_groups", "stream edges", key=GROUP_KEY, period="time_bucket")
# An empty ``shared`` array marks an edge as deleted.
LIVE_EDGES = Table(
    "live_edges", "stream edges", key=("src", "dst"), period="time_bucket"
)


class EdgeStream(StreamJob):
    """Links each new payment to the members of its groups, and retracts a group's links when it becomes a hub."""

    name = "edges"

    def __init__(
        self,
        warehouse: Warehouse,
        identity: DataFrame,
        rules: LinkRules = DEFAULT_RULES,
    ):
        """Initialize the job with ``identity``, the stored core device table."""
        super().__init__(warehouse)
        self._identity = identity
        self._rules = rules

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        max_group_size = self._rules.max_group_size
        payments = cleaning.clean_transactions(batch).withColumn(
            "time_bucket", self._rules.time_bucket()
        )
        new_payments = self.unseen(LINKED_PAYMENTS, payments, ["transactionid"])
        identity = self._identity.transform(
            build_key_filter(new_payments, ["transactionid"])
        )
        keys = linking.with_link_keys(new_payments, identity, self._rules)
        new_members = linking.get_capped_group_members(
            keys,
            linking.get_present_entities(keys, self._rules.entities),
            max_group_size,
        )
        group_updates = materialize(
            new_members.groupBy(*GROUP_KEY).agg(
                F.collect_list("transactionid").alias("members")
            )
        )

        existing_groups = self.stored_matches(
            LINK_GROUPS, group_updates
        ).withColumnRenamed("members", "old")
        groups = materialize(
            group_updates.join(existing_groups, list(GROUP_KEY), "left")
            .selectExpr(*GROUP_KEY, "members as new", "coalesce(old, array()) as old")
            .where(f"size(old) <= {max_group_size}")
            .withColumn(
                "members", F.expr(f"slice(concat(old, new), 1, {max_group_size + 1})")
            )
        )
        new_edges = _build_edges(
            groups.where(f"size(members) <= {max_group_size}"),
            "members",
            first="size(old)",
        )
        retracted_edges = _build_edges(
            groups.where(f"size(members) > {max_group_size}"), "old", first="0"
        )
        return {
            LINKED_PAYMENTS: new_payments.select("transactionid", "time_bucket"),
            LINK_GROUPS: groups.select(*GROUP_KEY, "members"),
            LIVE_EDGES: union_all(
                new_edges, self._without(materialize(retracted_edges))
            ),
        }

    def edges(self) -> DataFrame:
        return (
            self.warehouse.read(LIVE_EDGES)
            .where("size(shared) > 0")
            .select("src", "dst", "shared")
        )

    def _without(self, retracted_edges: DataFrame) -> DataFrame:
        """Return the affected stored edges with retracted entities removed from ``shared``. New edges never overlap
        with stored edges, because each has a new payment as an endpoint."""
        retractions = retracted_edges.selectExpr("src", "dst", "shared as lost")
        affected_edges = self.stored_matches(LIVE_EDGES, retracted_edges).join(
            retractions, ["src", "dst"]
        )
        return affected_edges.withColumn(
            "shared", F.array_except("shared", "lost")
        ).drop("lost")


def _build_edges(groups: DataFrame, members_column: str, first: str) -> DataFrame:
    """Build edges from each member of a bounded array, starting at index ``first``, to all preceding members."""
    return (
        groups.selectExpr("*", f"posexplode({members_column}) as (place, one)")
        .where(f"place >= {first}")
        .selectExpr(
            "entity",
            "time_bucket",
            "one",
            f"explode(slice({members_column}, 1, place)) as other",
        )
        .groupBy(
            F.least("one", "other").alias("src"),
            F.greatest("one", "other").alias("dst"),
            "time_bucket",
        )
        .agg(F.sort_array(F.collect_list("entity")).alias("shared"))
    )
