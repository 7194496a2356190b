"""Create streaming jobs with their file sources and lookup tables."""

from pyspark.sql import DataFrame

from ringwatch.errors import MissingInputError
from ringwatch.execution import materialize_columnar
from ringwatch.jobs.baseline import load_saved_forest
from ringwatch.operators import cleaning
from ringwatch.sources import catalog
from ringwatch.sources.streams import read_file_stream
from ringwatch.sources.tables import conform_to_schema
from ringwatch.sources.warehouse import Warehouse
from ringwatch.streaming.alerts import AlertStream
from ringwatch.streaming.base import StreamJob
from ringwatch.streaming.graph import EdgeStream
from ringwatch.streaming.ledger import CardBurstStream, LedgerStream, LinkKeyStream
from ringwatch.streaming.monitoring import GuardStream, RunMonitorStream

# The input table that each job reads as a stream.
_SOURCE_TABLE_BY_JOB = {
    LedgerStream: "raw_transactions",
    LinkKeyStream: "raw_transactions",
    CardBurstStream: "raw_transactions",
    EdgeStream: "raw_transactions",
    AlertStream: "raw_transactions",
    RunMonitorStream: "run_metrics",
    GuardStream: "sql_requests",
}
_JOBS_BY_NAME = {job_cls.name: job_cls for job_cls in _SOURCE_TABLE_BY_JOB}
JOB_NAMES = tuple(_JOBS_BY_NAME)


def create_stream_job(
    name: str, warehouse: Warehouse, source_dir: str, devices_dir: str | None = None
) -> tuple[StreamJob, DataFrame]:
    """Create the job called ``name`` and return it with its input stream, read from ``source_dir``."""
    spark = warehouse.spark
    job_cls = _JOBS_BY_NAME[name]
    if job_cls in (LinkKeyStream, AlertStream) and devices_dir is None:
        raise MissingInputError(
            f"The streaming job {name} also needs the folder of the device feed."
        )
    stream = read_file_stream(spark, source_dir, _SOURCE_TABLE_BY_JOB[job_cls])
    if job_cls is LinkKeyStream:
        return job_cls(warehouse), job_cls.interleave(
            stream, read_file_stream(spark, devices_dir, "raw_identity")
        )
    if job_cls is EdgeStream:
        return job_cls(warehouse, warehouse.read(catalog.IDENTITY)), stream
    if job_cls is AlertStream:
        forest, preparation = load_saved_forest(warehouse)
        identity = materialize_columnar(
            cleaning.clean_identity(
                conform_to_schema(spark.read.parquet(devices_dir), "raw_identity")
            )
        )
        return (
            job_cls(
                warehouse,
                forest,
                preparation,
                identity,
                warehouse.read(catalog.GRAPH_FEATURES),
            ),
            stream,
        )
    return job_cls(warehouse), stream
