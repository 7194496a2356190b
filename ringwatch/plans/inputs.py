"""The ledger and its derived datasets, computed directly from the input tables without a warehouse."""

from collections.abc import Collection, Mapping
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from ringwatch import schema
from ringwatch.execution import run_concurrently, estimate_sort_partitions
from ringwatch.models.forest import Forest
from ringwatch.operators import cleaning, features, linking, splits
from ringwatch.operators.feature_table import FeatureTable
from ringwatch.operators.features import FOREST_PREPROCESSING
from ringwatch.operators.forest import load_forest
from ringwatch.operators.graph import FEATURE_COLUMNS, TransactionGraph
from ringwatch.operators.keyed import spread_copies
from ringwatch.operators.linking import DEFAULT_RULES, LinkRules
from ringwatch.operators.matrix import Matrix
from ringwatch.sources.tables import read_table


class InputTables:
    """The input tables in ``data_dir``. Each instance is scoped to one query; no state is shared between queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @cached_property
    def raw_core(self) -> DataFrame:
        return self.raw_transactions.selectExpr(*schema.CORE_TRANSACTION)

    @cached_property
    def raw_identity(self) -> DataFrame:
        return self.table("raw_identity")

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned core transaction table."""
        return cleaning.clean_transactions(self.raw_core)

    @cached_property
    def wide_identity(self) -> DataFrame:
        return cleaning.clean_identity(self.raw_identity)

    @cached_property
    def identity(self) -> DataFrame:
        """The cleaned core identity table."""
        return self.wide_identity.select(*schema.CORE_IDENTITY)

    def keys(self, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
        return linking.with_link_keys(self.transactions, self.identity, rules)

    @cached_property
    def graph(self) -> TransactionGraph:
        return self.graph_by(DEFAULT_RULES)

    def graph_by(self, rules: LinkRules) -> TransactionGraph:
        """Build the graph of all transactions, with the partition count scaled to the input size."""
        identity_df = cleaning.clean_identity(self.raw_identity, self._core_partitions)
        keys_df = linking.with_link_keys(self._dealt_transactions, identity_df, rules)
        return TransactionGraph(keys_df, rules, self._core_partitions)

    @cached_property
    def _core_partitions(self) -> int | None:
        return estimate_sort_partitions(
            self.raw_core, len(schema.CORE_TRANSACTION) + len(schema.CORE_IDENTITY)
        )

    @cached_property
    def _dealt_transactions(self) -> DataFrame:
        """:attr:`transactions` for full-table processing, with the partition count scaled to the input size."""
        return cleaning.clean_transactions(
            spread_copies(self.raw_core, ["transactionid"], self._core_partitions)
        )

    @cached_property
    def forest(self) -> Forest:
        """The deployed forest model."""
        return load_forest(self.table("saved_forest"))

    def candidates(
        self, only: Collection[str] | None = None, predicate: Column | None = None
    ) -> FeatureTable:
        """Return the cleaned transactions with all transaction and identity features, or the subset in ``only``.

        Large tables are filtered by ``predicate`` before the shuffle, so it must reference only columns that cleaning
        does not modify. The remaining rows keep the full table's partitioning, because sketch results depend on it.
        Small tables are not filtered for the same reason: Spark partitions them by byte size.
        """
        raw = FeatureTable.pack(self.raw_transactions, only)
        # Include the joined identity and graph features in the row width, since the same task sorts them.
        n_joined_values = FeatureTable.pack(self.raw_identity, only).n_values + len(
            FEATURE_COLUMNS
        )
        n_partitions = estimate_sort_partitions(
            self.raw_transactions, raw.n_values + n_joined_values
        )
        if n_partitions and predicate is not None:
            raw = raw.where(predicate)
        repartitioned = raw.transform(
            partial(spread_copies, keys=["transactionid"], n_partitions=n_partitions)
        )
        transactions = repartitioned.transform(cleaning.clean_transactions)
        identity_df = cleaning.clean_identity(self.raw_identity, n_partitions)
        return transactions.with_identity(FeatureTable.pack(identity_df, only))

    def feature_table(
        self,
        fractions: Mapping[str, Fraction] = splits.TRAIN_TEST,
        for_forest: bool = False,
        part: str | None = None,
    ) -> FeatureTable:
        """Return the materialized candidate and graph features, split according to ``fractions``.

        With ``for_forest``, read only the features the deployed forest splits on, plus the amount, whose imputed value
        appears in reports. With ``part``, return only that split; large tables then avoid shuffling the wide rows of
        other splits. Split assignment and the graph are still computed from all transactions.
        """

        def build_split_candidates() -> FeatureTable:
            split_col = splits.build_split_column(self._dealt_transactions, fractions)
            selected_features = (
                (*self.forest.features, "transactionamt") if for_forest else None
            )
            return self.candidates(
                selected_features, None if part is None else split_col == part
            ).with_split(split_col)

        # Initialize both cached inputs first, since the concurrent branches below share them.
        run_concurrently(
            self.spark, lambda: self._dealt_transactions, lambda: self.raw_identity
        )
        _, candidates = run_concurrently(
            self.spark, lambda: self.graph.linked_features, build_split_candidates
        )
        materialized = (
            candidates.transform(self.graph.with_features)
            .also(schema.GRAPH_FEATURES)
            .stored()
        )
        return materialized if part is None else materialized.part(part)

    def forest_inputs(self) -> Matrix:
        """Return the feature matrix of all transactions, preprocessed for the deployed forest."""
        return features.prepare_features(
            self.feature_table(for_forest=True), FOREST_PREPROCESSING
        )[1]
