"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

from ringwatch.execution import SHUFFLE_CLEANUP_KEY

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default cache size of 100, and loops reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LARGE_ROW_SETTINGS = {
    # Each task holds several off-heap copies of its Arrow batch, which is costly at Spark's default of 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    SHUFFLE_CLEANUP_KEY: "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SETTINGS`, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName("ringwatch")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def tune_for_large_rows(spark: SparkSession) -> None:
    """Apply any :data:`LARGE_ROW_SETTINGS` not already set. Intended for jobs that own their session, not operators."""
    for key, value in LARGE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
