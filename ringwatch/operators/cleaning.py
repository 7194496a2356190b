"""Clean and deduplicate the raw payment and device feeds to build the ledger."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.functions.measures import fraud_count, total
from ringwatch.functions.periods import transaction_day
from ringwatch.operators.keyed import (
    get_first_per_key,
    skew_join_summary,
    repartition_with_partial_reduce,
)

UNKNOWN = "unknown"


def has_fractional_code() -> Column:
    """Check whether any issuer or address code has a fractional part. Such codes are invalid and never rounded."""
    return F.expr(
        " or ".join(
            f"coalesce({code} != rint({code}), false)" for code in schema.CODE_COLUMNS
        )
    )


def normalize_transactions(payments: DataFrame) -> DataFrame:
    """Cast codes to bigint, fill and lowercase email domains, and add the day number. Other columns pass through."""
    # Codes that overflow bigint become null. The cast alone would clamp 2^63 to 2^63 - 1.
    double_cols = [
        name
        for name, dtype in payments.dtypes
        if name in schema.CODE_COLUMNS and dtype != "bigint"
    ]
    codes = {
        code: F.expr(f"try_cast(nullif({code}, {float(2**63)}) as bigint)")
        for code in double_cols
    }
    emails = {
        email: F.expr(f"lower(coalesce({email}, '{UNKNOWN}'))")
        for email in schema.EMAIL_COLUMNS
    }
    return payments.withColumns(
        {**codes, **emails, "transaction_day": transaction_day()}
    )


def clean_transactions(raw: DataFrame, filtered_on: Sequence[str] = ()) -> DataFrame:
    """Drop payments with a fractional code, then deduplicate and normalize the rest.

    Duplicates in the feed are always exact copies, so the ``filtered_on`` columns can safely be added to the
    deduplication key. This lets Spark push later filters on those columns down to the scan.
    """
    payments = get_first_per_key(
        raw.where(~has_fractional_code()), ["transactionid", *filtered_on]
    )
    return normalize_transactions(payments)


def get_fractional_code_transactions(raw: DataFrame) -> DataFrame:
    """Return the core columns of the payments rejected by :func:`clean_transactions`, with the reason."""
    rejected = raw.select(*schema.CORE_TRANSACTION).where(has_fractional_code())
    return get_first_per_key(rejected, ["transactionid"]).withColumn(
        "reason", F.lit("fractional_code")
    )


def compute_identity_digest_bounds(
    raw: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return one row per id, with the id's row count and its ``lowest`` and ``highest`` row digests.

    The bounds are equal if all rows for the id are identical. Skewed ids are pre-aggregated before the shuffle, and
    only the selected columns are shuffled. With ``n_partitions``, the other rows are sorted once, in that many tasks.
    """
    fields = [
        schema.quoted(column) for column in raw.columns if column != "transactionid"
    ]
    digest = F.expr(
        f"xxhash64({', '.join(f'{field} is null, {field}' for field in fields)})"
    )

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        return df.groupBy("transactionid").agg(
            *[F.expr(f"first({field}) as {field}") for field in fields],
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            total("n_rows").alias("n_rows"),
        )

    hashed = raw.select("*", digest.alias("lowest")).selectExpr(
        "*", "lowest as highest", "1L as n_rows"
    )
    return aggregate_by_id(
        repartition_with_partial_reduce(
            hashed, ["transactionid"], n_partitions, aggregate_by_id
        )
    )


def normalize_identity(records: DataFrame) -> DataFrame:
    return records.fillna(UNKNOWN, list(schema.DEVICE_COLUMNS))


def get_consistent_identity(digest_bounds: DataFrame) -> DataFrame:
    """Return the normalized device record of each conflict-free id in :func:`compute_identity_digest_bounds`."""
    return normalize_identity(
        digest_bounds.where("lowest = highest").drop("lowest", "highest", "n_rows")
    )


def clean_identity(raw: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Deduplicate device records to at most one per payment, dropping ids whose rows differ in any column."""
    return get_consistent_identity(compute_identity_digest_bounds(raw, n_partitions))


def get_conflicting_identity(raw: DataFrame, digest_bounds: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`clean_identity`, with the reason."""
    reasons = digest_bounds.selectExpr(
        "transactionid", "n_rows", "if(lowest != highest, 'conflict', null) as reason"
    )
    return (
        skew_join_summary(raw, reasons, ["transactionid"], "n_rows")
        .where("reason is not null")
        .drop("n_rows")
    )


def build_wide_table(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Left join payments to their device records. Device columns with colliding names get the suffix ``_id``."""
    renamed = identity.withColumnsRenamed(
        get_identity_renames(transactions.columns, identity.columns)
    )
    return transactions.join(renamed.hint("merge"), "transactionid", "left")


def get_identity_renames(
    payment_columns: Collection[str], device_columns: Collection[str]
) -> dict[str, str]:
    """Map colliding device columns to their wide table names, repeating the suffix until each name is unique."""
    used_names = {*payment_columns, *device_columns}
    renames = {}
    for column in sorted(
        (set(payment_columns) & set(device_columns)) - {"transactionid"}
    ):
        renames[column] = column
        while renames[column] in used_names:
            renames[column] += schema.IDENTITY_SUFFIX
        used_names.add(renames[column])
    return renames


def narrow(wide: DataFrame, identity: DataFrame) -> DataFrame:
    """Undo :func:`build_wide_table` by dropping the trailing columns that came from a table like ``identity``."""
    return wide.drop(*wide.columns[1 - len(identity.columns) :])


def summarize_wide_table(wide: DataFrame) -> DataFrame:
    """Select the wide table's core columns and add ``n_wide_filled``, the number of non-null features per row."""
    features = [
        name
        for name in wide.columns
        if name in schema.TRANSACTION_FEATURES | schema.IDENTITY_FEATURES
    ]
    null_checks = ", ".join(["true", *(f"{name} is null" for name in features)])
    non_null_count = f"size(array_remove(array({null_checks}), true)) as n_wide_filled"
    return wide.selectExpr(
        *schema.LEDGER_COLUMNS, *schema.DEVICE_COLUMNS, non_null_count
    )


def compute_ledger_counts(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return a single row with the row counts of the cleaned tables, their overlap and the label counts."""
    payments = transactions.selectExpr("transactionid", "isfraud", "true as is_payment")
    devices = identity.selectExpr("transactionid", "true as has_device")
    return payments.join(devices, "transactionid", "full").agg(
        F.count("is_payment").alias("n_transactions"),
        F.count("has_device").alias("n_identity"),
        F.expr("count_if(is_payment and has_device)").alias("n_with_identity"),
        F.count("isfraud").alias("n_labelled"),
        fraud_count().alias("n_fraud"),
    )


def with_fraud_rate(counts: DataFrame) -> DataFrame:
    """Add the fraud rate among labelled payments to the output of :func:`compute_ledger_counts`."""
    return counts.withColumn("fraud_rate", F.try_divide("n_fraud", "n_labelled"))


def find_rule_violations(
    raw_transactions: DataFrame, raw_identity: DataFrame
) -> DataFrame:
    """Return one row per source table, id and violated rule, with the id's row count in that table."""
    payments = raw_transactions.groupBy("transactionid").agg(
        F.count("*").alias("n_payments"),
        F.bool_or(has_fractional_code()).alias("fractional"),
    )
    versions = raw_identity.groupBy(*map(schema.quoted, raw_identity.columns)).agg(
        F.count("*").alias("_copies")
    )
    devices = versions.groupBy("transactionid").agg(
        F.sum("_copies").alias("n_devices"), F.count("*").alias("n_versions")
    )
    checks = """stack(5,
        'raw_transactions', 'repeated',        n_payments, n_payments > 1,
        'raw_transactions', 'fractional_code', n_payments, fractional,
        'raw_identity',     'repeated',        n_devices,  n_devices > n_versions,
        'raw_identity',     'conflict',        n_devices,  n_versions > 1,
        'raw_identity',     'orphan',          n_devices,  n_payments is null
    ) as (source, problem, n_rows, broken)"""
    return (
        payments.join(devices, "transactionid", "full")
        .selectExpr("transactionid", checks)
        .where("broken")
        .select("source", "transactionid", "problem", "n_rows")
    )
