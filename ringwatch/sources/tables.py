"""Read Parquet input tables and validate them against their declared schemas."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.errors import InvalidDataError, MissingInputError
from ringwatch.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# Feeds may omit columns: missing core columns are filled with nulls, and missing feature columns are not added.
_FEED_CORE_COLUMNS = {
    "raw_transactions": schema.CORE_TRANSACTION,
    "raw_identity": schema.CORE_IDENTITY,
}

# For each declared type, the source types that are cast to it instead of being rejected.
_CASTABLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` and conform it to its declared schema."""
    path = _table_path(data_dir, table_name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(
                f"The input table {table_name} was not found at {path}."
            ) from error
        raise
    return conform_to_schema(df, table_name)


def table_fingerprint(
    spark: SparkSession, data_dir: str, table_name: str
) -> int | None:
    """Hash the paths, sizes and modification times of the table's files without opening them."""
    if not FileSystem(spark, data_dir).exists(f"{table_name}.parquet"):
        raise MissingInputError(
            f"The input table {table_name} was not found at {_table_path(data_dir, table_name)}."
        )
    files = spark.read.load(
        _table_path(data_dir, table_name), format="binaryFile", recursiveFileLookup=True
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Lowercase the column names and validate the columns declared for ``table_name``, casting compatible types."""
    lowercase_columns = [column.lower() for column in df.columns]
    if lowercase_columns != df.columns:
        df = df.toDF(*lowercase_columns)
    actual_types = dict(df.dtypes)
    column_exprs = {}
    for column, expected_type in schema.INPUT_TABLES[table_name].items():
        if column not in actual_types:
            if table_name not in _FEED_CORE_COLUMNS or column == "transactionid":
                raise InvalidDataError(
                    f"The table {table_name} has no column {column}."
                )
            if column in _FEED_CORE_COLUMNS[table_name]:
                log.warning(
                    "The table %s has no column %s; it is taken as null.",
                    table_name,
                    column,
                )
                column_exprs[column] = F.lit(None).cast(expected_type)
        elif actual_types[column] == "void" or actual_types[
            column
        ] in _CASTABLE_TYPES.get(expected_type, ()):
            column_exprs[column] = F.col(column).cast(expected_type)
        elif actual_types[column] != expected_type:
            raise InvalidDataError(
                f"{table_name}.{column} has type {actual_types[column]} instead of {expected_type}."
            )
    return df.withColumns(column_exprs) if column_exprs else df


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"
