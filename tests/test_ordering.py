"""Test row numbering, running aggregates and keyed joins on multi-partition DataFrames."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from ringwatch.errors import InvalidDataError
from ringwatch.execution import create_literal_df
from ringwatch.operators import keyed, ordering

RNG = random.Random(1)
ROWS = [
    (RNG.choice(["hot"] * 6 + [None, None, "a", "b"]), index, RNG.randrange(-9, 99))
    for index in range(400)
]
ROW_SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture
def table(scattered):
    return create_literal_df(scattered, RNG.sample(ROWS, len(ROWS)), ROW_SCHEMA)


def get_sorted_groups() -> list[list[tuple]]:
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), row[1]))
    return [list(rows) for _, rows in groupby(sorted_rows, lambda row: row[0])]


def test_with_position_assigns_consecutive_row_numbers(table):
    numbered_df = ordering.with_position(
        table, [F.desc("value"), "place"], "position", start=1
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    assert numbered_df.orderBy("position").collect() == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]


def test_with_position_handles_empty_input(table):
    assert (
        ordering.with_position(table.where("place < 0"), ["place"], "position").count()
        == 0
    )


def test_running_aggregates_span_range_partitions(table):
    running_df = ordering.with_running_aggregates(
        table, ["key"], ["place"], sums={"total": "value"}, maxima={"peak": "value"}
    )
    expected = {}
    for rows in get_sorted_groups():
        values = [row[2] for row in rows]
        expected |= zip(
            (row[1] for row in rows),
            zip(accumulate(values), accumulate(values, max), strict=True),
            strict=True,
        )
    assert {
        row.place: (row.total, row.peak) for row in running_df.collect()
    } == expected


def test_running_sum_without_groups(table):
    running_df = ordering.with_running_aggregates(
        table, [], ["place"], sums={"total": "value"}
    )
    assert [row.total for row in running_df.orderBy("place").collect()] == list(
        accumulate(row[2] for row in ROWS)
    )


@pytest.mark.parametrize("chunk_size", [64, 1_000])
def test_fold_in_order_preserves_state_across_chunks(table, monkeypatch, chunk_size):
    def update_state(state, row):
        return F.struct(
            row.place.alias("place"),
            F.pmod(state.digest * 31 + row.value, 1009).alias("digest"),
        )

    monkeypatch.setattr(ordering, "_RUN_LENGTH", 10)
    initial_state = F.expr("struct(0L as place, 7L as digest)")
    folded_df = ordering.fold_in_order(
        table.where("key is not null"),
        "key",
        ["place"],
        initial_state,
        update_state,
        chunk_size,
    )
    expected = {}
    for rows in get_sorted_groups():
        digest = 7
        for key, index, value in rows:
            digest = (digest * 31 + value) % 1009
            expected |= {index: digest} if key else {}
    assert {row.place: row.digest for row in folded_df.collect()} == expected


@pytest.mark.parametrize("max_bytes", [3, 1_000])
def test_skew_join_matches_regular_join(table, monkeypatch, max_bytes):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(keyed, "HOT_KEYS", 2)
    summary_df = table.where("key != 'b'").groupBy("key").count()
    joined_df = keyed.skew_join_summary(table, summary_df, ["key"], "count")
    assert sorted(joined_df.collect()) == sorted(
        table.join(summary_df, "key").collect()
    )


def test_require_unique_raises_on_duplicate_keys(table):
    keyed.require_unique(table, "place", "rows")
    with pytest.raises(InvalidDataError, match="rows.value is not a key"):
        keyed.require_unique(table, "value", "rows")
