"""Build link keys for payments and group the payments that share them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringwatch.functions.measures import fraud_count, pair_count
from ringwatch.functions.periods import DAYS_PER_WEEK, time_bucket
from ringwatch.operators.keyed import repartition_with_partial_reduce

log = logging.getLogger(__name__)

GROUP_KEY = ("entity", "entity_value", "time_bucket")
CANDIDATE_ENTITIES = ("card1", "device_key", "addr1", "p_emaildomain")


@dataclass(frozen=True)
class LinkRules:
    """Rules that determine whether two payments are linked.

    Attributes:
        entities: Columns to link on. Payments are linked when they share a value in any of them.
        window_days: Length of the tumbling window that linked payments must share. None disables windowing.
        max_group_size: Maximum number of payments that may share a value within a window. Larger groups are
            hubs, whose values are too common to be informative and produce no links.
    """

    entities: tuple[str, ...] = ("card1", "device_key")
    window_days: int | None = DAYS_PER_WEEK
    max_group_size: int = 50

    def __post_init__(self):
        if self.max_group_size < 2 or (
            self.window_days is not None and self.window_days < 1
        ):
            raise ValueError(
                "Linking needs groups of at least 2 payments and windows of at least 1 day."
            )

    def time_bucket(self) -> Column:
        return (
            F.lit(0).cast("bigint")
            if self.window_days is None
            else time_bucket(self.window_days)
        )


DEFAULT_RULES = LinkRules()


def device_key() -> Column:
    """Concatenate the device type and name into a key, or return null if both are empty."""
    return F.expr("nullif(concat(devicetype, '_', deviceinfo), '_')")


def get_device_keys(identity: DataFrame) -> DataFrame:
    """Return the device key (see :func:`device_key`) of each payment that has a device record."""
    return identity.select("transactionid", device_key().alias("device_key"))


def with_link_keys(
    transactions: DataFrame, identity: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``device_key`` and ``time_bucket`` to the cleaned transactions."""
    joined_df = transactions.join(
        get_device_keys(identity).hint("merge"), "transactionid", "left"
    )
    return joined_df.withColumn("time_bucket", rules.time_bucket())


def get_present_entities(keys: DataFrame, entities: Sequence[str]) -> list[str]:
    """Return the distinct entity columns present in ``keys``, logging a warning for each missing one."""
    for entity in entities:
        if entity not in keys.columns:
            log.warning("There is no entity column %s; it is skipped.", entity)
    return [entity for entity in dict.fromkeys(entities) if entity in keys.columns]


def explode_entity_values(
    keys: DataFrame, entities: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per payment and entity, with the value as a string in ``entity_value``. Nulls are kept."""
    entity_structs = [
        F.struct(F.lit(entity), F.col(entity).cast("string")) for entity in entities
    ]
    return keys.select(
        *passthrough_cols,
        F.inline(
            F.array(*entity_structs).cast(
                "array<struct<entity:string,entity_value:string>>"
            )
        )
    )


def get_group_memberships(
    keys: DataFrame, entities: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per payment and group it belongs to, dropping null entity values and null time buckets."""
    return explode_entity_values(
        keys, entities, "time_bucket", *passthrough_cols
    ).dropna(subset=["entity_value", "time_bucket"])


def get_capped_group_members(
    keys: DataFrame,
    entities: Sequence[str],
    max_group_size: int,
    *passthrough_cols: str,
    n_partitions: int | None = None
) -> DataFrame:
    """Return up to ``max_group_size + 1`` members per group, which is enough to identify hubs.

    Hubs produce no links, so their remaining members cannot affect the result. Spark drops them before the shuffle,
    which prevents skew from hot keys. If ``n_partitions`` is set, groups are sorted in that many tasks, and only hubs
    large enough to fill a task are truncated beforehand. Detecting those requires an extra scan of ``keys``.
    """
    row_number = F.row_number().over(_group_window().orderBy("transactionid"))

    def cap_group_size(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("place", row_number)
            .where(F.col("place") <= max_group_size + 1)
            .drop("place")
        )

    members_df = get_group_memberships(
        keys, entities, "transactionid", *passthrough_cols
    )
    return cap_group_size(
        repartition_with_partial_reduce(
            members_df, GROUP_KEY, n_partitions, cap_group_size
        )
    )


def get_linking_members(
    keys: DataFrame,
    entities: Sequence[str],
    max_group_size: int,
    *passthrough_cols: str,
    n_partitions: int | None = None
) -> DataFrame:
    """Return the members of all linking groups, with ``group_size`` and the lowest member ID as ``group_id``."""
    group_window = _group_window()
    return (
        get_capped_group_members(
            keys, entities, max_group_size, *passthrough_cols, n_partitions=n_partitions
        )
        .withColumns(
            {
                "group_size": F.count("*").over(group_window),
                "group_id": F.min("transactionid").over(group_window),
            }
        )
        .where(F.col("group_size").between(2, max_group_size))
    )


def get_linking_groups(keys: DataFrame, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per linking group, with its member IDs in ascending order."""
    members_df = get_linking_members(
        keys, get_present_entities(keys, rules.entities), rules.max_group_size
    )
    return members_df.groupBy(*GROUP_KEY, "group_size").agg(
        F.sort_array(F.collect_list("transactionid")).alias("members")
    )


def get_hub_groups(keys: DataFrame, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per group above the size limit, with its fraud count and number of skipped pairs."""
    return (
        get_group_memberships(
            keys, get_present_entities(keys, rules.entities), "isfraud"
        )
        .groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("group_size"), fraud_count().alias("n_fraud"))
        .where(F.col("group_size") > rules.max_group_size)
        .withColumn("n_pairs_skipped", pair_count("group_size"))
    )


def _group_window() -> WindowSpec:
    # Spark sorts by a short prefix of the first key, so put the most selective column first.
    return Window.partitionBy("entity_value", "time_bucket", "entity")
