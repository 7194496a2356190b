import os
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ringwatch.plans.registry import all_queries
from ringwatch.session import build_session
from ringwatch.sources.warehouse import Warehouse
from tests.support import collect_rows


class QueryResultCache:
    """Cache of registered query results. Queries run once each, concurrently, because small jobs are mostly idle."""

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor):
        self._spark = spark
        self._pool = pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, names: Iterable[str], data_dir: str) -> None:
        for name in names:
            if (name, data_dir) not in self._started:
                self._started[name, data_dir] = self._pool.submit(
                    self._compute, name, data_dir
                )

    def __call__(self, name: str, data_dir: str) -> list[dict]:
        self.start([name], data_dir)
        return self._started[name, data_dir].result()

    def _compute(self, name: str, data_dir: str) -> list[dict]:
        return collect_rows(all_queries()[name](self._spark, data_dir))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # With the default stack size, whether Spark can parse the most deeply nested test SQL depends on JIT compilation.
        "spark.driver.extraJavaOptions": "-Xss8m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session that simulates large tables: many input splits, no partition coalescing, no auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    return session


@pytest.fixture(scope="session")
def results(spark):
    pool = ThreadPoolExecutor(6)
    yield QueryResultCache(spark, pool)
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
