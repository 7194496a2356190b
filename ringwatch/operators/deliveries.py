"""Parse delivered CSV files, given as a table of lines, into typed records.

Each line is parsed independently against its file's header, so a file of any size can be split across many tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.execution import MAX_BROADCAST_BYTES, materialize
from ringwatch.functions import csv_fields
from ringwatch.functions.measures import total
from ringwatch.functions.wide import (
    prevent_inlining,
    array_literal_sql,
    string_array_literal,
)
from ringwatch.operators import cleaning
from ringwatch.operators.keyed import (
    get_first_per_key,
    repartition_with_partial_reduce,
    union_all,
)

# Ordering columns for deduplication: a later line supersedes an earlier one with the same id.
VERSION_COLUMNS = ("delivered_at", "file_name", "line_no")
STATUSES = ("skipped", "bad_shape", "bad_value", "accepted")

_LINES_PER_SLICE = 1_000
_PARSERS = {
    "bigint": csv_fields.parse_bigint,
    "double": csv_fields.parse_double,
    "string": csv_fields.null_if_missing,
}
_PARSED_AS = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "string": "string",
}


@dataclass(frozen=True)
class Feed:
    """The schema of one file type. An invalid core value rejects the line; an invalid feature value becomes null.

    Attributes:
        discovered: Features discovered in file headers. Their types are inferred from their values.
        whole_lines: Whether a line overwrites the entire record, so columns missing from its file become null.
    """

    name: str
    core: dict[str, str]
    features: dict[str, str]
    discovered: tuple[str, ...] = ()
    whole_lines: bool = False

    @property
    def has_payments(self) -> bool:
        return self.name == "transaction"

    @property
    def columns(self) -> list[str]:
        """The columns of the feed's cleaned records."""
        return [
            *(schema.LEDGER_COLUMNS if self.has_payments else self.core),
            *self.features,
        ]

    def with_features(self, names) -> "Feed":
        """Return a copy of the feed with only the features in ``names``; the others are not parsed."""
        return replace(
            self,
            features={
                name: dtype for name, dtype in self.features.items() if name in names
            },
        )


TRANSACTION_FEED = Feed(
    "transaction", schema.CORE_TRANSACTION, schema.TRANSACTION_FEATURES
)
IDENTITY_FEED = Feed("identity", schema.CORE_IDENTITY, schema.IDENTITY_FEATURES)
CORE_TRANSACTION_FEED = TRANSACTION_FEED.with_features(())
CORE_IDENTITY_FEED = IDENTITY_FEED.with_features(())


def parse_lines(
    lines: DataFrame, feed: Feed, raw_cols: Sequence[str] | None = None
) -> DataFrame:
    """Parse each line of the feed into typed columns, with a ``status`` and, if it is rejected, a ``reason``.

    The status is ``header`` for line 1, otherwise the first of :data:`STATUSES` that applies. If ``raw_cols`` is
    given, their unparsed values are returned in the ``texts`` array, with null for columns missing from the file.
    """
    dtypes = feed.core | feed.features
    names = list(dtypes)
    lookup_cols = list(dict.fromkeys([*names, *(raw_cols or ())]))
    with_layout = _with_header_layout(
        lines.where(F.col("feed") == feed.name), lookup_cols
    )
    tokenized = with_layout.withColumn(
        "fields", prevent_inlining(csv_fields.split_fields(F.col("line_text")))
    )

    # Parse all columns of a type in one array transform, which keeps the query plan small for wide feeds.
    by_type = {
        dtype: [name for name in names if _PARSED_AS[dtypes[name]] == dtype]
        for dtype in _PARSERS
    }
    arrays = [
        _parse_columns(by_type[dtype], names, parse).alias(f"{dtype}s")
        for dtype, parse in _PARSERS.items()
    ]
    arrays.append(
        _parse_columns(list(feed.core), names, csv_fields.null_if_missing).alias(
            "core_texts"
        )
    )
    value_exprs = {
        name: f"try_cast(parsed.{dtype}s[{index}] as {dtypes[name]})"
        for dtype, group in by_type.items()
        for index, name in enumerate(group)
    }
    errors = F.struct(
        _get_shape_error().alias("shape"),
        _get_value_error(feed, value_exprs).alias("value"),
    )
    parsed = tokenized.withColumn("parsed", prevent_inlining(F.struct(*arrays)))
    validated = parsed.withColumn("problem", prevent_inlining(errors))
    status = """case when line_no = 1 then 'header'
                     when line_text = '' or line_text = header then 'skipped'
                     when problem.shape is not null then 'bad_shape'
                     when problem.value is not null then 'bad_value'
                     else 'accepted' end as status"""
    reason = "coalesce(problem.shape, problem.value) as reason"
    select_exprs = [f"{value_exprs[name]} as {name}" for name in names]
    if raw_cols is not None:
        validated = validated.withColumn(
            "texts", _parse_columns(list(raw_cols), lookup_cols, lambda field: field)
        )
        select_exprs.append("texts")
    return validated.selectExpr(
        *VERSION_COLUMNS, "feed", "line_text", status, reason, *select_exprs
    )


def parse_header_names(header: Column) -> Column:
    """Parse a header into lowercase column names, adding an underscore to empty, reserved or unsupported ones."""
    pattern = r"\A(?:|_version|_copy)\z|\$(?=\{)"
    return F.transform(
        csv_fields.split_fields(F.lower(header)),
        lambda name: F.regexp_replace(name, pattern, "$0_"),
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("status = 'accepted'").drop(
        "feed", "line_text", "status", "reason"
    )


def get_rejected_lines(*parsed_dfs: DataFrame) -> DataFrame:
    """Return the malformed lines of the given feeds, with their raw text and rejection reason."""
    columns = (
        "file_name",
        "line_no",
        "feed",
        "delivered_at",
        "status",
        "reason",
        "line_text",
    )
    return union_all(
        *(
            df.where("status in ('bad_shape', 'bad_value')").select(*columns)
            for df in parsed_dfs
        )
    )


def get_latest_records(parsed: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return the latest accepted line for each id as a whole record, with its :data:`VERSION_COLUMNS`.

    With ``n_partitions``, the lines are sorted only once, in that many tasks. They are read twice, so materialize them.
    """

    def dedupe(df: DataFrame) -> DataFrame:
        return get_first_per_key(
            df, ["transactionid"], [F.desc(name) for name in VERSION_COLUMNS]
        )

    return dedupe(
        repartition_with_partial_reduce(
            get_accepted_lines(parsed), ["transactionid"], n_partitions, dedupe
        )
    )


def get_latest_transactions(
    parsed: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    return cleaning.normalize_transactions(get_latest_records(parsed, n_partitions))


def get_latest_identity(
    parsed: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    return cleaning.normalize_identity(get_latest_records(parsed, n_partitions))


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by status and the core columns missing from its header."""
    return union_all(
        *(
            _build_feed_report(lines, feed)
            for feed in (CORE_TRANSACTION_FEED, CORE_IDENTITY_FEED)
        )
    )


def _build_feed_report(lines: DataFrame, feed: Feed) -> DataFrame:
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    file_stats = (
        parse_lines(lines, feed)
        .groupBy("file_name", "feed")
        .agg(
            F.expr("count_if(line_no != 1) as n_lines"),
            *counts,
            F.expr("max(if(line_no = 1, line_text, null)) header"),
        )
    )
    core_cols = string_array_literal(sorted(feed.core))
    missing_cols = F.coalesce(
        F.array_except(core_cols, parse_header_names(F.col("header"))), core_cols
    )
    return file_stats.withColumn("missing_columns", missing_cols).drop("header")


def _with_header_layout(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Join each line to its file's ``header``, field count (``width``) and positions of ``columns`` (``places``)."""
    headers = lines.where("line_no = 1").select(
        "file_name",
        F.col("line_text").alias("header"),
        parse_header_names(F.col("line_text")).alias("names"),
    )
    positions = F.transform(
        string_array_literal(columns),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layouts = materialize(
        headers.select(
            "file_name",
            "header",
            F.array_size("names").alias("width"),
            positions.alias("places"),
        )
    )
    size_bytes = layouts.agg(
        total(F.expr("octet_length(file_name || header) + 4 * size(places) + 64"))
    ).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        return lines.join(F.broadcast(layouts), "file_name", "left")
    salted_lines = lines.withColumn("slice", F.expr(f"line_no div {_LINES_PER_SLICE}"))
    salted_layouts = (
        salted_lines.select("file_name", "slice")
        .distinct()
        .join(layouts.hint("merge"), "file_name")
    )
    return salted_lines.join(
        salted_layouts.hint("merge"), ["file_name", "slice"], "left"
    ).drop("slice")


def _parse_columns(
    columns: list[str], lookup_cols: list[str], parse: Callable[[Column], Column]
) -> Column:
    indexes = F.expr(
        array_literal_sql([lookup_cols.index(name) for name in columns], "int")
    )
    return F.transform(
        indexes, lambda index: parse(F.get("fields", F.col("places")[index]))
    )


def _get_shape_error() -> Column:
    return F.expr(
        """
        case when width is null then 'the file has no readable header'
             when fields is null then 'a quote stays open'
             when size(fields) != width then concat(size(fields), ' fields instead of ', width) end"""
    )


def _get_value_error(feed: Feed, value_exprs: dict[str, str]) -> Column:
    rules = [
        f"when parsed.core_texts[{index}] is not null and {value_exprs[name]} is null then '{name} is no valid {dtype}'"
        for index, (name, dtype) in enumerate(feed.core.items())
        if dtype != "string"
    ]
    rules.append(
        f"when {value_exprs['transactionid']} is null then 'transactionid is missing'"
    )
    if "isfraud" in feed.core:
        rules.append(
            f"when {value_exprs['isfraud']} not in (0, 1) then 'isfraud is neither 0 nor 1'"
        )
    return F.expr(f"case {' '.join(rules)} end")
