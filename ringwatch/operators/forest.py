"""Random forest training, loading and scoring.

A forest is stored as a table with one row per tree, using the ``saved_forest`` schema. Forests trained here and
deployed forests therefore share all scoring and explanation code.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ringwatch import schema
from ringwatch.errors import InvalidDataError, MissingInputError
from ringwatch.execution import materialize, new_scratch_path, create_literal_df
from ringwatch.functions.measures import is_graph_feature, total
from ringwatch.functions.randomness import SEED
from ringwatch.functions.wide import string_array_literal
from ringwatch.models.forest import LEAF, Forest
from ringwatch.operators.features import ClassBalance
from ringwatch.operators.forest_growth import grow_forest
from ringwatch.operators.matrix import Matrix
from ringwatch.operators.ordering import get_top_n

# The forest is sent to every executor. This limit is about 200 MB, or 500 full trees of depth 12.
MAX_FOREST_NODES = 4_200_000
# Importances are compared at this precision so that floating-point error cannot break a tie.
IMPORTANCE_DECIMALS = 12
# Spark ML caches kilobytes per row and runs each row through the trees sequentially, which is too slow above this size.
MAX_SPARK_ML_ROWS = 100_000
_MIN_ROWS_PER_PARTITION = 750
_MAX_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings. The same settings and data produce the same forest on any cluster.

    ``n_partitions`` is a target, which is adjusted if the partitions would be very small or very large.
    """

    n_trees: int = 200
    max_depth: int = 12
    seed: int = SEED
    n_partitions: int = 8


DEFAULT_FOREST_SETTINGS = ForestSettings()


def load_forest(trees: DataFrame) -> Forest:
    """Collect a tree table to the driver after validating that it is non-empty and within the node limit."""
    n_nodes = trees.agg(total(F.size("left_child"))).first()[0]
    if n_nodes == 0:
        raise MissingInputError(
            "The saved forest holds no tree; train and save one first."
        )
    if n_nodes > MAX_FOREST_NODES:
        raise InvalidDataError(
            f"The forest has {n_nodes} nodes; at most {MAX_FOREST_NODES} can be applied."
        )
    return Forest.from_arrow(trees.toArrow())


def score(matrix: Matrix, forest: Forest, keep_cells: bool = False) -> DataFrame:
    """Score each row, returning the matrix's context columns and ``fraud_probability``."""
    return matrix.aligned(forest.features).map(
        forest.predict, "fraud_probability", DoubleType(), keep_cells
    )


def train_forest(
    train: Matrix,
    balance: ClassBalance,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit a forest with balanced class weights and return its tree table.

    If either class is missing, the forest is a single leaf. Above :data:`MAX_SPARK_ML_ROWS`, :func:`grow_forest`
    is used instead of Spark ML. It fits the same kind of forest, but with different random sampling.
    """
    spark = train.rows.sparkSession
    if not balance.has_both_classes:
        fraud_weight = float(balance.n_fraud > 0)
        leaf = (0, [LEAF], [LEAF], [""], [0.0], [1 - fraud_weight], [fraud_weight])
        return create_literal_df(
            spark, [leaf], schema.to_ddl(schema.INPUT_TABLES["saved_forest"])
        )

    if balance.n_rows <= MAX_SPARK_ML_ROWS:
        return materialize(_fit_with_spark_ml(train, balance, settings))

    n_cores = max(settings.n_partitions, spark.sparkContext.defaultParallelism)
    n_tasks = n_cores * math.ceil(balance.n_rows / (n_cores * _MAX_ROWS_PER_PARTITION))
    return materialize(
        grow_forest(
            train, balance, settings.n_trees, settings.max_depth, settings.seed, n_tasks
        )
    )


def compute_feature_importances(trees: DataFrame) -> DataFrame:
    """Compute each split feature's Gini importance, normalized per tree and averaged over trees with positive gain."""
    impurity_sql = "zip_with(legit_weight, fraud_weight, (legit, fraud) -> 2 * legit * fraud / (legit + fraud)) as mass"
    split_gains_sql = """inline(transform(left_child, (left, node) -> struct(
        split_feature[node] as feature, mass[node] - get(mass, left) - get(mass, right_child[node]) as gain)))"""
    gain_shares = (
        trees.selectExpr("*", impurity_sql)
        .selectExpr("tree_id", split_gains_sql)
        .where("gain is not null")
        .withColumn("tree_gain", F.sum("gain").over(Window.partitionBy("tree_id")))
        .groupBy("feature")
        .agg(F.expr("sum(if(tree_gain > 0, gain / tree_gain, 0)) as share"))
    )
    # Shares sum to 1 for each tree with positive gain, so their total is the number of such trees.
    n_trees = gain_shares.agg(F.rint(F.sum("share"))).scalar()
    return gain_shares.select(
        "feature",
        F.coalesce(F.try_divide("share", n_trees), F.lit(0.0)).alias("importance"),
    )


def get_top_features(features: DataFrame, metric: str, n: int) -> DataFrame:
    """Return the top ``n`` features by ``metric``, adding ``importance_rank`` and ``is_graph_feature``."""
    order_by = [F.round(metric, IMPORTANCE_DECIMALS).desc(), "feature"]
    return get_top_n(features, order_by, n, "importance_rank").withColumn(
        "is_graph_feature", is_graph_feature()
    )


def _fit_with_spark_ml(
    train: Matrix, balance: ClassBalance, settings: ForestSettings
) -> DataFrame:
    legit_weight, fraud_weight = balance.balanced_weights
    # Bootstrap sampling depends on partitioning and row order, so pin both to make training reproducible.
    repartitioned = train.keeping("transactionid", "isfraud").rows.repartition(
        _choose_partition_count(balance, settings), "transactionid"
    )
    vectorized = materialize(
        train.over(repartitioned.sortWithinPartitions("transactionid")).with_vectors()
    )
    train_df = vectorized.select(
        F.col("isfraud")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        F.when(F.col("isfraud") == 1, fraud_weight)
        .otherwise(legit_weight)
        .alias("weight"),
        array_to_vector("features").alias("features"),
    )
    classifier = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        cacheNodeIds=True,
    )
    return extract_tree_table(
        train_df.sparkSession, classifier.fit(train_df), train.names
    )


def _choose_partition_count(balance: ClassBalance, settings: ForestSettings) -> int:
    """Choose a partition count of at least 2, otherwise exceeding the requested count only if memory requires it.

    The count is kept low because every partition shuffles one histogram per node being split.
    """
    target_count = min(settings.n_partitions, balance.n_rows // _MIN_ROWS_PER_PARTITION)
    return max(2, target_count, balance.n_rows // _MAX_ROWS_PER_PARTITION)


def extract_tree_table(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    feature_names: tuple[str, ...],
) -> DataFrame:
    """Convert a Spark ML model to a tree table by saving it and reading it back.

    Spark ML exposes a model's nodes only in its saved form, as one Parquet row per node.
    """
    model_path = new_scratch_path(spark, "forest")
    model.write().save(model_path)
    node = F.struct(
        F.col("id"),
        F.col("leftChild").alias("left_child"),
        F.col("rightChild").alias("right_child"),
        F.coalesce(
            F.get(string_array_literal(feature_names), "split.featureIndex"), F.lit("")
        ).alias("split_feature"),
        F.expr(
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) as split_threshold"
        ),
        F.expr("impurityStats[0] as legit_weight"),
        F.expr("impurityStats[1] as fraud_weight"),
    )
    array_columns = [
        f"nodes.{column}"
        for column in schema.INPUT_TABLES["saved_forest"]
        if column != "tree_id"
    ]
    return (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr("bigint(treeID) as tree_id", "nodeData.*")
        .groupBy("tree_id")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select("tree_id", *array_columns)
        # Drop trees with an empty bootstrap sample, which can occur on very small training sets.
        .where("legit_weight[0] + fraud_weight[0] > 0")
    )
