"""Queries for the transaction graph, graph features and link rule diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from ringwatch.jobs import graph as graph_job
from ringwatch.jobs import ingest, merge
from ringwatch.jobs.cards import build_card_network
from ringwatch.operators import diagnosis, graph, linking
from ringwatch.operators.graph import FEATURE_COLUMNS
from ringwatch.operators.linking import CANDIDATE_ENTITIES, DEFAULT_RULES, LinkRules
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Warehouse

SWEEP_WINDOW_DAYS = (1, 3, 7, 14, 30)
SWEEP_GROUP_LIMITS = (10, 20, 50, 100, 200)


def link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's link keys: card, device and week."""
    return (
        InputTables(spark, data_dir)
        .keys()
        .select("transactionid", "card1", "device_key", "time_bucket")
    )


def entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and device groups that link transactions, with their members."""
    return linking.get_linking_groups(InputTables(spark, data_dir).keys())


def hub_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that exceed the size limit for linking, with their fraud statistics."""
    return linking.get_hub_groups(InputTables(spark, data_dir).keys())


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's nodes with their label, amount, product and day."""
    return InputTables(spark, data_dir).graph.nodes().drop("time_bucket")


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per linked pair of transactions, with the entities they share."""
    return InputTables(spark, data_dir).graph.edges().drop("time_bucket")


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's degree, clustering coefficient and component without materializing edges."""
    return InputTables(spark, data_dir).graph.with_features().select(*FEATURE_COLUMNS)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph's size and how much the group size limit excludes."""
    return InputTables(spark, data_dir).graph.summary()


def degree_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the node degree of fraudulent and legitimate transactions."""
    return graph.degree_by_class(InputTables(spark, data_dir).graph.with_degree())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components containing multiple known frauds, with their cards, devices and amounts."""
    return InputTables(spark, data_dir).graph.fraud_rings()


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the core tables, derive the node, edge and feature tables, and return the stored features."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.publish_core_tables(warehouse, inputs.transactions, inputs.identity)
    graph_job.build_graph(warehouse)
    return warehouse.read(catalog.GRAPH_FEATURES).select(*FEATURE_COLUMNS)


def graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph features, merge deliveries, recompute the affected weeks, and return the stored features."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.publish_core_tables(warehouse, inputs.transactions, inputs.identity)
    graph_job.build_graph(warehouse, tables=[catalog.GRAPH_FEATURES])
    merge.merge_deliveries(warehouse, inputs.table("landing_lines"))
    graph_job.refresh_graph(warehouse)
    return warehouse.read(catalog.GRAPH_FEATURES).select(*FEATURE_COLUMNS)


def graph_features_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph features with the billing region as a third linking entity."""
    rules = LinkRules(entities=(*DEFAULT_RULES.entities, "addr1"))
    features_df = InputTables(spark, data_dir).graph_by(rules).with_features()
    return features_df.select(
        "transactionid", "degree", "n_triangles", "clustering_coeff", "component_size"
    )


def all_time_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile connected components with no time window. Their time span separates repeat customers from bursts."""
    rules = LinkRules(window_days=None)
    return InputTables(spark, data_dir).graph_by(rules).component_profiles()


def card_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph of cards that shared a device, and return each card's graph and neighbour fraud features."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_card_network(warehouse, inputs.transactions, inputs.identity)
    return warehouse.read(catalog.CARD_FEATURES)


def entity_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the connectivity of fraudulent and legitimate transactions for each candidate entity in isolation."""
    return diagnosis.diagnose_entities(
        InputTables(spark, data_dir).keys(), LinkRules(entities=CANDIDATE_ENTITIES)
    )


def link_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge counts and fraud signal over a grid of time windows and group size limits."""
    signal_df = diagnosis.compute_link_signal(
        InputTables(spark, data_dir).keys(),
        DEFAULT_RULES.entities,
        SWEEP_WINDOW_DAYS,
        SWEEP_GROUP_LIMITS,
    )
    return signal_df.drop("pct_isolated", "fraud_rate")


def sliding_window_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions on the same card or device within seven days before or after, ignoring bucket boundaries."""
    return diagnosis.sliding_window_degree(InputTables(spark, data_dir).keys())


def entity_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct count of each candidate entity, per week and overall."""
    return diagnosis.approximate_cardinality(
        InputTables(spark, data_dir).keys(), CANDIDATE_ENTITIES
    )
