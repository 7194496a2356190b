"""Candidate transaction features, before any preprocessing is fitted."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ringwatch import schema
from ringwatch.execution import materialize
from ringwatch.functions.wide import double_array_sql
from ringwatch.schema import quoted

# ID, label and time columns. component_id is an arbitrary identifier, so its magnitude is meaningless.
NON_FEATURES = frozenset(
    {
        "transactionid",
        "isfraud",
        "transactiondt",
        "transaction_day",
        "time_bucket",
        "component_id",
    }
)
# Columns passed through unprocessed alongside the features, so reports need no join back to the ledger.
CONTEXT_COLUMNS = (
    "transactionid",
    "split",
    "isfraud",
    "transactiondt",
    "transaction_day",
    "transactionamt",
    "card1",
    "in_graph",
    *schema.GRAPH_FEATURES,
)

_CORE_COLUMNS = frozenset(
    {*CONTEXT_COLUMNS, *schema.CORE_TRANSACTION, *schema.CATEGORICAL_FEATURES}
)
# Columns derived by the library rather than read from the ledger.
_DERIVED_COLUMNS = (NON_FEATURES | _CORE_COLUMNS) - {
    *schema.LEDGER_COLUMNS,
    *schema.CORE_IDENTITY,
}
_DECLARED_COLUMNS = (
    *schema.CORE_TRANSACTION,
    *schema.TRANSACTION_FEATURES,
    *schema.IDENTITY_FEATURES,
)
_MODEL_ORDER = {
    name: index
    for index, name in enumerate((*_DECLARED_COLUMNS, None, *schema.GRAPH_FEATURES))
}


@dataclass(frozen=True)
class FeatureTable:
    """Transactions with the features listed in ``numeric`` packed into a single array column, ``numbers``.

    Spark sorts, shuffles and joins an array as a single block of bytes. That is several times faster than handling
    hundreds of separate columns, and it keeps query plans small. Core and categorical columns are left unchanged.
    """

    rows: DataFrame
    numeric: tuple[str, ...]

    @classmethod
    def pack(
        cls, df: DataFrame, feature_names: Collection[str] | None = None
    ) -> "FeatureTable":
        """Pack the numeric candidate features into ``numbers``, restricted to ``feature_names`` if given."""
        excluded = NON_FEATURES | set(schema.CATEGORICAL_FEATURES)
        candidates = (
            f.name
            for f in df.schema
            if isinstance(f.dataType, NumericType) and f.name not in excluded
        )
        numeric = tuple(
            name
            for name in candidates
            if feature_names is None or name in feature_names
        )
        core_columns = [column for column in df.columns if column in _CORE_COLUMNS]
        array_sql = double_array_sql([f"double({quoted(name)})" for name in numeric])
        return cls(df.selectExpr(*core_columns, f"{array_sql} as numbers"), numeric)

    @classmethod
    def of_ledger(
        cls, wide_df: DataFrame, feature_names: Collection[str] | None = None
    ) -> "FeatureTable":
        """Rename the stored wide table's columns with :func:`to_feature_name`, then :meth:`pack` it."""
        return cls.pack(
            wide_df.withColumnsRenamed(
                {name: to_feature_name(name) for name in _DERIVED_COLUMNS}
            ),
            feature_names,
        )

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(
            name for name in schema.CATEGORICAL_FEATURES if name in self.rows.columns
        )

    @property
    def n_values(self) -> int:
        """The number of values per row, counting each packed feature separately."""
        return len(self.numeric) + len(self.rows.columns) - 1

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "FeatureTable":
        """Apply a DataFrame transformation, which must not modify ``numbers``."""
        return FeatureTable(func(self.rows), self.numeric)

    def where(self, condition: Column | str) -> "FeatureTable":
        return FeatureTable(self.rows.where(condition), self.numeric)

    def part(self, split: str) -> "FeatureTable":
        return self.where(F.col("split") == split)

    def only(self, names: Collection[str]) -> "FeatureTable":
        """Drop the numeric features that are not in ``names``."""
        selected = {
            name: f"numbers[{index}]"
            for index, name in enumerate(self.numeric)
            if name in names
        }
        return FeatureTable(
            self.rows.withColumn(
                "numbers", F.expr(double_array_sql(list(selected.values())))
            ),
            tuple(selected),
        )

    def with_split(self, split: Column) -> "FeatureTable":
        return FeatureTable(self.rows.withColumn("split", split), self.numeric)

    def with_identity(self, identity: "FeatureTable") -> "FeatureTable":
        """Left-join the identity features, which are null for transactions without an identity record."""
        names = [
            name + schema.IDENTITY_SUFFIX if name in self.numeric else name
            for name in identity.numeric
        ]
        identity_df = identity.rows.withColumnRenamed("numbers", "theirs").hint("merge")
        joined = self.rows.join(identity_df, "transactionid", "left")
        numbers = F.expr(
            f"concat(numbers, coalesce(theirs, array_repeat(double(null), {len(names)})))"
        )
        return FeatureTable(
            joined.withColumn("numbers", numbers).drop("theirs"),
            (*self.numeric, *names),
        )

    def with_graph_features(self, graph_features: DataFrame) -> "FeatureTable":
        """Left-join the graph features, which default to 0 where ``in_graph`` is false."""
        graph_df = graph_features.selectExpr(
            "transactionid", *schema.GRAPH_FEATURES, "true as in_graph"
        )
        defaults = {"in_graph": False, **dict.fromkeys(schema.GRAPH_FEATURES, 0)}
        joined = self.rows.join(graph_df.hint("merge"), "transactionid", "left").fillna(
            defaults
        )
        return FeatureTable(joined, self.numeric).also(schema.GRAPH_FEATURES)

    def also(self, columns: Sequence[str]) -> "FeatureTable":
        """Append numeric columns to the packed features."""
        numbers = F.expr(f"numbers || {double_array_sql(columns)}")
        return FeatureTable(
            self.rows.withColumn("numbers", numbers), (*self.numeric, *columns)
        )

    def context(self) -> list[str]:
        return [column for column in CONTEXT_COLUMNS if column in self.rows.columns]

    def stored(self) -> "FeatureTable":
        """Materialize the table so that fitting and preprocessing can read it without reshuffling wide rows."""
        projected = self.rows.selectExpr(*self.context(), *self.categorical, "numbers")
        return FeatureTable(materialize(projected), self.numeric)

    def cells(self, *passthrough_columns: str) -> DataFrame:
        """Explode to one row per transaction and numeric feature, with ``slot`` (index in ``numeric``) and ``value``."""
        projected = self.rows.selectExpr(*passthrough_columns, "numbers")
        return projected.selectExpr(
            "* except (numbers)", "posexplode(numbers) as (slot, value)"
        )


def to_feature_name(column: str) -> str:
    """Return a source column's feature name, prefixed if it collides with a derived column such as ``degree``."""
    return f"delivered {column}" if column in _DERIVED_COLUMNS else column


def sort_in_model_order(feature_names: Iterable[str]) -> list[str]:
    """Sort features with declared columns first (in schema order), then undeclared columns, then graph features."""
    return sorted(
        feature_names, key=lambda name: _MODEL_ORDER.get(name, _MODEL_ORDER[None])
    )
