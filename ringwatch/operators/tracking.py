"""Reports on training runs (one row per run) and their logged points (one row per logging call).

Logging calls may be repeated, late or corrected. Of several values for one step, the latest holds, then the
greatest. Spark orders NaN, the mark of an undefined metric, above all numbers; results show it as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.models import optimization
from ringwatch.operators.keyed import union_all
from ringwatch.operators.ordering import (
    fold_in_order,
    with_position,
    with_running_aggregates,
)

# The names under which runs are logged, and by which the dashboard finds them.
EXPERIMENT = "fraud-detection"
BASELINE_STAGE = "3-baseline"
NETWORK_STAGE = "4-gnn"
PLAIN_FOREST_RUN = "rf_no_graph_features"
GRAPH_FOREST_RUN = "rf_with_graph_features"
NETWORK_RUN = "gnn_run"
TUNED_NETWORK_RUN = "gnn_v2_tuned"

CURVE_METRICS = ("train_loss", "val_auc", "val_pr_auc")
EPOCH_METRICS = (*CURVE_METRICS, "lr")
TEST_METRICS = ("test_auc", "test_pr_auc")


def get_final_points(distinct_points: DataFrame) -> DataFrame:
    """Per run and metric, the number of points and the step and value of the last one."""
    final = F.max(F.struct("step", "logged_at", "metric_value"))
    return distinct_points.groupBy("run_id", "metric").agg(
        F.count("*").alias("n_points"),
        final["step"].alias("final_step"),
        _get_metric_value(final).alias("final_value"),
    )


def get_evaluated_runs(runs: DataFrame, points: DataFrame) -> DataFrame:
    """The runs that have a final ``test_auc``, with that and their final ``test_pr_auc``."""
    results = _pivot_latest_values(points, ["run_id"], TEST_METRICS)
    return runs.join(results.where("test_auc is not null"), "run_id")


def model_comparison(
    runs: DataFrame, points: DataFrame, experiment: str = EXPERIMENT
) -> DataFrame:
    """The evaluated runs of an experiment with rounded test metrics, numbered newest first."""
    shown = get_evaluated_runs(
        runs.where(F.col("experiment") == experiment), points
    ).selectExpr(
        "run_id",
        "start_time",
        "coalesce(run_name, 'unknown') as run_name",
        "coalesce(stage, '') as stage",
        *(f"bround({metric}, 4) as {metric}" for metric in TEST_METRICS),
    )
    numbered = with_position(
        shown, [F.desc("start_time"), "run_id"], "position", start=1
    )
    return numbered.select("run_id", "position", "run_name", "stage", *TEST_METRICS)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Per experiment and run name, the newest run (ties to the smallest id) and the number of runs."""
    newest = F.expr(
        "min(struct(timestamp_ntz'1970-01-01' - start_time as age, run_id, run_status, start_time))"
    )
    return (
        runs.where("run_name is not null")
        .groupBy("experiment", "run_name")
        .agg(newest.alias("newest"), F.count("*").alias("n_runs"))
        .select(
            "experiment",
            "run_name",
            "newest.run_id",
            "newest.run_status",
            "newest.start_time",
            "n_runs",
        )
    )


def get_latest_run_id(
    runs: DataFrame, run_name: str, experiment: str = EXPERIMENT
) -> str | None:
    named = runs.where(
        (F.col("experiment") == experiment) & (F.col("run_name") == run_name)
    )
    newest = named.orderBy(F.desc("start_time"), "run_id").select("run_id").first()
    return newest and newest.run_id


def get_training_curve(points: DataFrame, run_id: str | None) -> DataFrame:
    """Every distinct loss and validation point of one run, rounded and numbered by metric and epoch."""
    own = points.where(
        (F.col("run_id") == F.lit(run_id)) & F.col("metric").isin(*CURVE_METRICS)
    ).distinct()
    numbered = with_position(
        own, ["metric", "step", "logged_at", "metric_value"], "position", start=1
    )
    return numbered.selectExpr(
        "position",
        "step as epoch",
        "metric",
        "bround(nanvl(metric_value, null), 6) as value",
    )


def build_epoch_table(
    points: DataFrame, metrics: Sequence[str] = EPOCH_METRICS
) -> DataFrame:
    """One row per run and epoch at which any of ``metrics`` was logged, with one column per metric."""
    return _pivot_latest_values(points, ["run_id", "step"], metrics).withColumnRenamed(
        "step", "epoch"
    )


def best_checkpoints(points: DataFrame) -> DataFrame:
    """Per run with a validation score, the earliest epoch with the best one, and that epoch's other metrics."""
    epoch = F.expr(
        "struct(-val_pr_auc as rank, epoch, val_pr_auc, val_auc, train_loss)"
    )
    best = F.min(F.when(F.isnotnull("val_pr_auc"), epoch))
    return (
        build_epoch_table(points)
        .groupBy("run_id")
        .agg(best.alias("best"), F.max("epoch").alias("last_epoch"))
        .where("best is not null")
        .selectExpr(
            "run_id",
            "best.epoch as best_epoch",
            "best.val_pr_auc as best_val_pr_auc",
            "best.val_auc",
            "best.train_loss",
            "last_epoch",
        )
    )


def summarize_run_progress(distinct_points: DataFrame) -> DataFrame:
    """Per run, how far it has come and its best validation score so far."""
    progress = distinct_points.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        F.max("logged_at").alias("last_logged_at"),
        F.count("*").alias("n_points"),
    )
    best = best_checkpoints(distinct_points.where("metric = 'val_pr_auc'"))
    return progress.join(
        best.select("run_id", "best_epoch", "best_val_pr_auc"), "run_id", "left"
    )


def replay_early_stopping(
    points: DataFrame, patience: int = optimization.STOP_PATIENCE
) -> DataFrame:
    """Per run, where :class:`optimization.EarlyStopping` would have stopped it and what it would have kept."""
    scores = with_running_aggregates(
        build_epoch_table(points, ["val_pr_auc"]),
        ["run_id"],
        ["epoch"],
        sums={"turn": F.lit(1)},
    )
    contender = f"if(val_pr_auc > {optimization.NO_BEST_SCORE}, struct(val_pr_auc, -turn as seniority, epoch), null)"
    tracked = with_running_aggregates(
        scores, ["run_id"], ["epoch"], maxima={"best": F.expr(contender)}
    )
    moment = "struct(turn, epoch, best)"
    return (
        tracked.groupBy("run_id")
        .agg(
            F.expr(
                f"min(if(turn + coalesce(best.seniority, 0) >= {patience}, {moment}, null)) as stop"
            ),
            F.expr(f"max({moment}) as last"),
        )
        .withColumn("end", F.coalesce("stop", "last"))
        .selectExpr(
            "run_id",
            "stop is not null as stopped_early",
            "end.epoch as stopped_epoch",
            "end.best.epoch as best_epoch",
            "end.best.val_pr_auc as best_val_pr_auc",
            "last.turn - end.turn as epochs_saved",
        )
    )


def replay_plateau_schedule(
    points: DataFrame, rate: float = optimization.INITIAL_RATE
) -> DataFrame:
    """Per run and validated epoch, the rate that :class:`optimization.PlateauSchedule` would have set."""
    state_type = "struct<epoch: bigint, improved: boolean, best: double, stalled: int, rate: double>"

    def step(state: Column, point: Column) -> Column:
        score = point.val_pr_auc
        improved = score.isNotNull() & (
            state.best.isNull() | (score > state.best * optimization.PLATEAU_GAIN)
        )
        stalled = F.when(improved, 0).otherwise(
            (state.stalled + 1) % optimization.PLATEAU_EPOCHS
        )
        can_fall = (
            state.rate * (1 - optimization.RATE_FACTOR) > optimization.MIN_RATE_STEP
        )
        factor = F.when(
            ~improved & (stalled == 0) & can_fall, optimization.RATE_FACTOR
        ).otherwise(1.0)
        best = F.when(improved, score).otherwise(state.best)
        return F.struct(point.epoch, improved, best, stalled, state.rate * factor).cast(
            state_type
        )

    start = F.struct(*map(F.lit, (None, None, None, 0, rate))).cast(state_type)
    states = fold_in_order(
        build_epoch_table(points, ["val_pr_auc"]), "run_id", ["epoch"], start, step
    )
    return states.selectExpr("run_id", "epoch", "improved", "rate as replayed_lr")


def runs_against_baseline(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Each evaluated network run against the latest forest baseline of its experiment that started no later.

    This as-of join is a running maximum over both kinds of run in time order, so it pairs up nothing.
    """
    evaluated = get_evaluated_runs(runs, points)
    baselines = (
        evaluated.where(F.col("run_name") == GRAPH_FOREST_RUN)
        .groupBy("experiment", "start_time")
        .agg(F.min(F.struct("start_time", "run_id", *TEST_METRICS)).alias("offered"))
    )
    columns = ("experiment", "start_time", "run_id", *TEST_METRICS)
    networks = evaluated.where(F.col("stage") == NETWORK_STAGE).select(*columns)
    # Baseline rows have no run_id, which sorts them ahead of the network runs of the same instant.
    timeline = with_running_aggregates(
        union_all(baselines, networks),
        ["experiment"],
        ["start_time", "run_id"],
        maxima={"baseline": "offered"},
    )
    return timeline.where("run_id is not null").selectExpr(
        "run_id",
        "experiment",
        "baseline.run_id as baseline_run_id",
        "test_auc - baseline.test_auc as auc_delta",
        "test_pr_auc - baseline.test_pr_auc as pr_auc_delta",
    )


def _pivot_latest_values(
    points: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Per key, one column for each metric with the value of its last point."""
    point = F.struct("step", "logged_at", "metric_value")
    latest = [
        _get_metric_value(F.max(F.when(F.col("metric") == metric, point))).alias(metric)
        for metric in metrics
    ]
    return points.where(F.col("metric").isin(*metrics)).groupBy(*keys).agg(*latest)


def _get_metric_value(point: Column) -> Column:
    return F.nanvl(point["metric_value"], F.lit(None))
