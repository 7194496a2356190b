"""Streaming jobs for the training run and SQL request logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.execution import materialize
from ringwatch.functions.measures import total
from ringwatch.operators import sql_audit, tracking
from ringwatch.operators.keyed import skew_join_summary, union_all
from ringwatch.sources.warehouse import Table
from ringwatch.streaming.base import StreamJob

SEEN_POINTS = Table("seen_points", "stream runs", period="first_week")
RUN_STARTS = Table("run_starts", "stream runs")
RUN_PROGRESS = Table("run_progress", "stream runs", key=("run_id",))

_DAY_KEY = ("request_date", "reason")
_MONTH = "year(request_date) * 12 + month(request_date)"
JUDGED_REQUESTS = Table("judged_requests", "stream guard", period=_MONTH)
BLOCKED_REQUESTS = Table("blocked_requests", "stream guard", period=_MONTH)
ACTIVE_ANALYSTS = Table("active_analysts", "stream guard", period=_MONTH)
VERDICT_COUNTS = Table("verdict_counts", "stream guard", key=_DAY_KEY)


class RunMonitorStream(StreamJob):
    """Tracks each training run's progress and best validation score.

    A re-logged metric can lower the best score, so runs with new points are re-aggregated from their stored points.
    Points are partitioned by the week their run was first seen, so a batch of active runs skips older runs' history.
    """

    name = "runs"

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        columns = list(schema.INPUT_TABLES["run_metrics"])
        first_week = F.expr("min(floor(unix_date(date(logged_at)) / 7)) as first_week")
        runs = materialize(
            batch.groupBy("run_id").agg(first_week, F.count("*").alias("n_points"))
        )
        known_runs = self.stored_matches(RUN_STARTS, runs, ["run_id"]).selectExpr(
            "run_id", "first_week as known_week"
        )
        runs = materialize(runs.join(known_runs, "run_id", "left"))
        run_partitions = runs.selectExpr(
            "run_id", "n_points", "coalesce(known_week, first_week) as first_week"
        )

        batch_points = materialize(
            skew_join_summary(
                batch.select(*columns), run_partitions, ["run_id"], "n_points"
            ).drop("n_points")
        )
        stored_points = self.stored_matches(
            SEEN_POINTS, batch_points, ["run_id"]
        ).withColumn("was_seen", F.lit(True))
        points = (
            union_all(batch_points, stored_points)
            .groupBy(*batch_points.columns)
            .agg(F.max("was_seen").alias("was_seen"))
        )
        points = materialize(points)
        return {
            RUN_STARTS: runs.where("known_week is null").select("run_id", "first_week"),
            SEEN_POINTS: points.where("was_seen is null").drop("was_seen"),
            RUN_PROGRESS: tracking.summarize_run_progress(points),
        }


class GuardStream(StreamJob):
    """Audits each SQL request once, records blocked requests, and counts requests and analysts per day and verdict."""

    name = "guard"

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        requests = batch.withColumn("request_date", F.col("asked_at").cast("date"))
        audit_results = sql_audit.audit_requests(requests, "request_date", "analyst")
        new_requests = self.unseen(JUDGED_REQUESTS, audit_results, ["request_id"])
        daily_analysts = (
            new_requests.where("analyst is not null")
            .select(*_DAY_KEY, "analyst")
            .distinct()
        )
        new_analysts = self.unseen(
            ACTIVE_ANALYSTS, daily_analysts, daily_analysts.columns
        )

        increments = materialize(
            _sum_daily_counts(
                new_requests.selectExpr(*_DAY_KEY, "1L as n_requests"),
                new_analysts.selectExpr(*_DAY_KEY, "1L as n_analysts"),
            )
        )
        return {
            JUDGED_REQUESTS: new_requests.select("request_id", "request_date"),
            BLOCKED_REQUESTS: new_requests.where("not allowed").drop("allowed"),
            ACTIVE_ANALYSTS: new_analysts,
            VERDICT_COUNTS: _sum_daily_counts(
                increments, self.stored_matches(VERDICT_COUNTS, increments)
            ),
        }


def _sum_daily_counts(*counts: DataFrame) -> DataFrame:
    sum_exprs = [total(column).alias(column) for column in ("n_requests", "n_analysts")]
    return union_all(*counts).groupBy(*_DAY_KEY).agg(*sum_exprs)
