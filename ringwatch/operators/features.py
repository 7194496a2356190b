"""Preprocessing that converts candidate features into model input vectors.

Feature selection, medians, scales and category encodings are all fitted on training rows only.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ringwatch.execution import collect_bounded, run_concurrently, create_literal_df
from ringwatch.functions.wide import double_array_sql
from ringwatch.operators import statistics
from ringwatch.operators.categories import CategoryCodes
from ringwatch.operators.feature_table import FeatureTable, sort_in_model_order
from ringwatch.operators.matrix import NO_SLOT, FeatureSpec, Matrix
from ringwatch.schema import GRAPH_FEATURES

log = logging.getLogger(__name__)

MAX_FEATURES = 20_000


@dataclass(frozen=True)
class PreprocessingConfig:
    """Per-model options: the placeholder for null categories, and whether to standardize numeric features."""

    null_token: str
    standardized: bool


FOREST_PREPROCESSING = PreprocessingConfig(null_token="nan", standardized=False)
NETWORK_PREPROCESSING = PreprocessingConfig(null_token="missing", standardized=True)


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor that converts transactions to a :class:`Matrix`: numeric features, then category codes."""

    numeric: tuple[FeatureSpec, ...]
    categorical: tuple[str, ...]
    codes: CategoryCodes

    @classmethod
    def fit(cls, train: FeatureTable, config: PreprocessingConfig) -> "Preparation":
        """Fit on the training set, dropping numeric features whose training values are all missing."""
        numeric, codes = run_concurrently(
            train.rows.sparkSession,
            lambda: _fit_numeric(train, config),
            lambda: CategoryCodes.fit(train.rows, train.categorical, config.null_token),
        )
        return cls(numeric, train.categorical, codes)

    @classmethod
    def from_tables(
        cls, inputs: DataFrame, codes: DataFrame, config: PreprocessingConfig
    ) -> "Preparation":
        """Restore a fitted preprocessor from its :meth:`inputs_table` and its category code table."""
        rows = sorted(
            collect_bounded(inputs, MAX_FEATURES, "model inputs"),
            key=lambda row: row.position,
        )
        numeric_rows = [row for row in rows if row.kind == "numeric"]
        numeric = [
            FeatureSpec(row.feature, NO_SLOT, row.median, row.center, row.scale)
            for row in numeric_rows
        ]
        categorical = [row.feature for row in rows if row.kind == "categorical"]
        return cls(
            tuple(numeric), tuple(categorical), CategoryCodes(codes, config.null_token)
        )

    @property
    def names(self) -> tuple[str, ...]:
        return (*(feature.name for feature in self.numeric), *self.categorical)

    def inputs_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            ("numeric", spec.name, spec.fill, spec.center, spec.scale)
            for spec in self.numeric
        ]
        rows += [("categorical", name, None, None, None) for name in self.categorical]
        schema_ddl = "position int, kind string, feature string, median double, center double, scale double"
        return create_literal_df(
            spark, [(position, *row) for position, row in enumerate(rows)], schema_ddl
        )

    def apply(self, transactions: FeatureTable) -> Matrix:
        """Preprocess ``transactions``. Numeric features absent from the table are treated as missing values."""
        index_by_name = {
            name: index
            for index, name in enumerate((*transactions.numeric, *self.categorical))
        }
        specs = (*self.numeric, *map(FeatureSpec, self.categorical))
        encoded = self.codes.encode(transactions.rows, self.categorical)
        return Matrix(
            encoded.selectExpr(
                *transactions.context(),
                f"numbers || {double_array_sql(self.categorical)} as cells",
            ),
            tuple(
                replace(spec, slot=index_by_name.get(spec.name, NO_SLOT))
                for spec in specs
            ),
        )


@dataclass(frozen=True)
class ClassBalance:
    """Label counts of a training set, and class weights that compensate for class imbalance."""

    n_legit: int
    n_fraud: int

    @classmethod
    def of(cls, train: DataFrame) -> "ClassBalance":
        return cls(
            *train.selectExpr("count_if(isfraud = 0)", "count_if(isfraud = 1)").first()
        )

    @property
    def n_rows(self) -> int:
        return self.n_legit + self.n_fraud

    @property
    def has_both_classes(self) -> bool:
        return self.n_legit > 0 and self.n_fraud > 0

    @property
    def raw_ratio(self) -> float:
        return self.n_legit / max(self.n_fraud, 1)

    @property
    def balanced_weights(self) -> tuple[float | None, ...]:
        """Class weights that give both classes the same total weight."""
        return tuple(
            self.n_rows / (2 * n) if n else None for n in (self.n_legit, self.n_fraud)
        )

    @property
    def softened_weights(self) -> tuple[float, float]:
        """Class weights using the square root of the class ratio, because the full ratio makes gradients too noisy."""
        return 1.0, math.sqrt(self.raw_ratio)


def prepare_features(
    transactions: FeatureTable, config: PreprocessingConfig
) -> tuple[Preparation, Matrix]:
    """Fit a preprocessor on the 'train' split of a materialized table, then apply it to the whole table."""
    preprocessor = Preparation.fit(transactions.part("train"), config)
    return preprocessor, preprocessor.apply(transactions)


def build_feature_catalog(train: FeatureTable) -> DataFrame:
    """List each candidate feature with its kind, non-null training count, selection status and vector position."""
    kinds = dict.fromkeys(
        sort_in_model_order(train.numeric), "numeric"
    ) | dict.fromkeys(train.categorical, "categorical")
    non_null_counts = statistics.count_non_nulls(train)
    selected = [
        name
        for name, kind in kinds.items()
        if kind == "categorical" or non_null_counts[name] > 0
    ]
    positions = {name: index for index, name in enumerate(selected)}
    return create_literal_df(
        train.rows.sparkSession,
        [
            (
                name,
                kind,
                name in GRAPH_FEATURES,
                non_null_counts[name],
                name in positions,
                positions.get(name),
            )
            for name, kind in kinds.items()
        ],
        "feature string, kind string, is_graph_feature boolean, n_train_filled bigint, kept boolean, position int",
    )


def _fit_numeric(
    train: FeatureTable, config: PreprocessingConfig
) -> tuple[FeatureSpec, ...]:
    profile = statistics.FeatureProfile(train)
    if empty_features := [
        name for name in train.numeric if name not in profile.medians
    ]:
        log.info(
            "Dropping features without a training value: %s", ", ".join(empty_features)
        )
    names = sort_in_model_order(
        name for name in train.numeric if name in profile.medians
    )
    specs = [FeatureSpec(name, fill=profile.medians[name].median) for name in names]
    if config.standardized:
        moments = profile.moments
        specs = [
            replace(
                spec, center=moments[spec.name].mean, scale=moments[spec.name].scale
            )
            for spec in specs
        ]
    return tuple(specs)
