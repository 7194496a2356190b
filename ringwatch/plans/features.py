"""Queries for dataset splits, feature statistics and preprocessed model inputs."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from ringwatch.execution import run_concurrently, create_literal_df
from ringwatch.jobs.model_store import recipe_tables
from ringwatch.jobs.network import report_featureless_nodes
from ringwatch.operators import categories, features, splits, statistics
from ringwatch.operators.features import (
    FOREST_PREPROCESSING,
    NETWORK_PREPROCESSING,
    ClassBalance,
)
from ringwatch.operators.splits import TRAIN_TEST, TRAIN_VAL_TEST
from ringwatch.plans.inputs import InputTables
from ringwatch.sources import catalog
from ringwatch.sources.warehouse import Warehouse

_MATRIX_CONTEXT_COLUMNS = ("transactionid", "split", "isfraud")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled transactions chronologically: the first 80% are 'train', the rest 'test'."""
    return splits.split_by_position(
        InputTables(spark, data_dir).transactions, TRAIN_TEST
    )


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to a chronological 70/10/20 split, or null if it is unlabelled."""
    transactions = InputTables(spark, data_dir).transactions
    return transactions.select(
        "transactionid",
        splits.build_split_column(transactions, TRAIN_VAL_TEST).alias("split"),
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate features in model order, flagging those with values in the training set."""
    return features.build_feature_catalog(
        InputTables(spark, data_dir).feature_table(part="train")
    )


def train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact training median, used to impute missing values for the forest."""
    train = InputTables(spark, data_dir).feature_table(part="train")
    rows = [
        (feature, *astuple(stats))
        for feature, stats in statistics.FeatureProfile(train).medians.items()
    ]
    return create_literal_df(
        spark, rows, "feature string, n_filled bigint, n_missing bigint, median double"
    )


def train_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the training medians using fixed-size sketches."""
    return statistics.approximate_medians(
        InputTables(spark, data_dir).feature_table(part="train")
    )


def train_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and scale used to impute and standardize the graph network's numeric inputs."""
    profile = statistics.FeatureProfile(
        InputTables(spark, data_dir).feature_table(TRAIN_VAL_TEST, part="train")
    )
    rows = [
        (feature, profile.medians[feature].median, *astuple(stats))
        for feature, stats in profile.moments.items()
    ]
    return create_literal_df(
        spark, rows, "feature string, median double, mean double, scale double"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift between the training and test periods."""
    return statistics.compute_drift(InputTables(spark, data_dir).feature_table())


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's encoding of each category, with -1 for categories unseen in training."""
    inputs = InputTables(spark, data_dir)
    candidates = inputs.candidates(only=()).with_split(
        splits.build_split_column(inputs.transactions, TRAIN_TEST)
    )
    return categories.compute_category_usage(
        candidates.rows, candidates.categorical, FOREST_PREPROCESSING.null_token
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' label counts and class weights. The forest also trains on the network's validation set."""
    transactions = InputTables(spark, data_dir).transactions
    split_col = splits.build_split_column(transactions, TRAIN_VAL_TEST)
    counts = {
        (split, label): n
        for split, label, n in transactions.groupBy(split_col, "isfraud")
        .count()
        .collect()
    }

    def get_class_balance(*split_names: str) -> ClassBalance:
        return ClassBalance(
            *(
                sum(counts.get((split, label), 0) for split in split_names)
                for label in (0, 1)
            )
        )

    forest = get_class_balance("train", "val")
    network = get_class_balance("train")
    models = (
        ("forest", forest, forest.balanced_weights),
        ("network", network, network.softened_weights),
    )
    rows = [
        (
            model,
            label,
            (balance.n_legit, balance.n_fraud)[label],
            balance.raw_ratio,
            weights[label],
        )
        for model, balance, weights in models
        for label in (0, 1)
    ]
    return create_literal_df(
        spark,
        rows,
        "model string, isfraud int, n_rows bigint, raw_ratio double, weight double",
    )


def forest_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forest's imputed, encoded feature vectors and preprocessing tables, and return the stored vectors."""
    preparation, matrix = features.prepare_features(
        InputTables(spark, data_dir).feature_table(), FOREST_PREPROCESSING
    )
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as draft:
        vectors_df = matrix.keeping(*_MATRIX_CONTEXT_COLUMNS).with_vectors()
        draft.replace_all(
            {catalog.FOREST_MATRIX: vectors_df, **recipe_tables(draft, preparation)}
        )
    return warehouse.read(catalog.FOREST_MATRIX)


def sage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph network's node table of standardized feature vectors, labels and splits."""
    inputs = InputTables(spark, data_dir)
    feature_table = inputs.feature_table(TRAIN_VAL_TEST)
    (_, matrix), _ = run_concurrently(
        spark,
        lambda: features.prepare_features(feature_table, NETWORK_PREPROCESSING),
        lambda: report_featureless_nodes(inputs.graph.nodes(), feature_table.rows),
    )
    return matrix.keeping(*_MATRIX_CONTEXT_COLUMNS).with_vectors()
