"""Key lookups on large stored tables that minimize the amount of data scanned."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import (
    MAX_BROADCAST_BYTES,
    collect_if_small,
    materialize_columnar,
)
from ringwatch.functions.measures import fraud_count, total
from ringwatch.operators import linking
from ringwatch.operators.keyed import skew_join_summary

# Maximum number of keys to push down to the Parquet reader, which checks them against every row group.
MAX_PUSHED_KEYS = 1_000
_BYTES_PER_ROW = 32


def is_any_of(values_by_column: Mapping[str, Collection[int | str | None]]) -> Column:
    """Build a pushdown predicate that is true if any column has one of its listed values. Nulls never match."""
    non_null_values = {
        column: sorted(set(values) - {None})
        for column, values in values_by_column.items()
    }
    return reduce(
        or_,
        (
            F.col(column).isin(values)
            for column, values in non_null_values.items()
            if values
        ),
        F.lit(False),
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose ``key`` is in ``lookup_df``, pushing small key sets down to the scan."""
    key_rows = collect_if_small(lookup_df.select(key), MAX_PUSHED_KEYS)
    return (
        df
        if key_rows is None
        else df.where(is_any_of({key: [row[key] for row in key_rows]}))
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join two stored tables on ``key``, which must be unique in ``lookup_df``.

    Small key sets are pushed down to the scan, and ``lookup_df`` is broadcast when it fits to avoid shuffling ``df``.
    Otherwise, a scan of just the key column identifies the hot keys, which must not be shuffled.
    """
    estimated_bytes = lookup_df.agg(
        total(F.octet_length(F.concat_ws("", *lookup_df.columns)) + _BYTES_PER_ROW)
    ).first()[0]
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return prefilter_by_keys(df, lookup_df, key).join(F.broadcast(lookup_df), key)
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("_size"))
    return skew_join_summary(
        df, materialize_columnar(lookup_df.join(key_counts_df, key)), [key], "_size"
    ).drop("_size")


def summarize_prior_activity(
    payments: DataFrame, cases: DataFrame, entities: Collection[str]
) -> DataFrame:
    """For each case and entity, aggregate the strictly earlier ``payments`` that share the case's entity value.

    ``payments`` must include ``device_key``. ``cases`` is broadcast, so its size must be bounded. Payments are
    aggregated map-side, regardless of how many share a value. A null value or time yields an empty history.
    """
    case_entities_df = linking.explode_entity_values(
        cases, list(entities), "transactionid", "transactiondt"
    )
    passthrough_cols = (
        "transactionid",
        "transactiondt",
        "isfraud",
        "transactionamt",
        "device_key",
    )
    column_renames = {"transactionid": "earlier_id", "transactiondt": "earlier_time"}
    payment_entities_df = linking.explode_entity_values(
        payments, list(entities), *passthrough_cols
    ).withColumnsRenamed(column_renames)
    history_df = payment_entities_df.join(
        F.broadcast(case_entities_df), ["entity", "entity_value"]
    ).where("earlier_time < transactiondt")
    aggregations = {
        "n_payments": F.count("*"),
        "n_fraud": fraud_count(),
        "n_devices": F.count_distinct("device_key"),
        "total_amount": total("transactionamt"),
    }
    summary_df = history_df.groupBy("transactionid", "entity").agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        F.max(F.struct("earlier_time", "earlier_id"))["earlier_id"].alias(
            "previous_transactionid"
        ),
    )
    return (
        case_entities_df.drop("transactiondt")
        .join(summary_df, ["transactionid", "entity"], "left")
        .fillna(0, list(aggregations))
    )
