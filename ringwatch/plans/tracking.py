"""Experiment tracking queries over training runs and their metrics."""

from pyspark.sql import DataFrame, SparkSession

from ringwatch.jobs import runs
from ringwatch.operators import tracking
from ringwatch.sources.tables import read_table
from ringwatch.sources.warehouse import Warehouse


def run_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past runs and their metric history into the run store, and return each stored run's final metrics."""
    warehouse = Warehouse.scratch(spark)
    runs.load_runs(
        warehouse, _runs(spark, data_dir), _read_run_metrics(spark, data_dir)
    )
    return runs.final_metrics(warehouse)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the evaluated runs for the dashboard, newest first."""
    return tracking.model_comparison(
        _runs(spark, data_dir), _read_run_metrics(spark, data_dir)
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each experiment and run name."""
    return tracking.get_latest_runs(_runs(spark, data_dir))


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training curve of the latest tuned network run for the dashboard."""
    run_id = tracking.get_latest_run_id(
        _runs(spark, data_dir), tracking.TUNED_NETWORK_RUN
    )
    return tracking.get_training_curve(_read_run_metrics(spark, data_dir), run_id)


def epoch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full training history to one row per epoch and one column per metric."""
    return tracking.build_epoch_table(_read_run_metrics(spark, data_dir))


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch of the best checkpoint to restore for each run."""
    return tracking.best_checkpoints(_read_run_metrics(spark, data_dir))


def early_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping for each run, returning the stopping epoch and the number of epochs saved."""
    return tracking.replay_early_stopping(_read_run_metrics(spark, data_dir))


def lr_plateau_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the learning rate per run and epoch, halving it whenever the validation metric plateaus."""
    return tracking.replay_plateau_schedule(_read_run_metrics(spark, data_dir))


def runs_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each network run to the forest baseline as of the run's start time."""
    return tracking.runs_against_baseline(
        _runs(spark, data_dir), _read_run_metrics(spark, data_dir)
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def _read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")
