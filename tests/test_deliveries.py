"""Test CSV parsing against a character-by-character reference parser. Malformed lines are synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from ringwatch import schema
from ringwatch.execution import create_literal_df
from ringwatch.functions import csv_fields
from ringwatch.operators.deliveries import CORE_IDENTITY_FEED, CORE_TRANSACTION_FEED
from ringwatch.plans.deliveries import ingest_files
from tests import brute_force
from tests.support import run_duckdb_query

QUERIES = (
    "csv_transactions",
    "csv_identity",
    "csv_file_report",
    "csv_rejected_lines",
    "ingest_files",
)


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def data_dir(request, results):
    results.start(QUERIES, request.getfixturevalue(request.param))
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(data_dir):
    return run_duckdb_query("FROM landing_lines", data_dir)


def validate_feed_lines(lines) -> list[dict]:
    return [
        line
        for feed in (CORE_TRANSACTION_FEED, CORE_IDENTITY_FEED)
        for line in brute_force.validate_lines(lines, feed)
    ]


def test_split_fields_matches_reference_on_random_lines(spark):
    rng = random.Random(2)
    texts = {
        "".join(
            rng.choices(
                ['"', '""', ",", ",", "a", "\\", " ", "é", "\r"], k=rng.randrange(9)
            )
        )
        for _ in range(4_000)
    }
    texts |= {'"' + 'x""' * 20_000 + '",' * 2, '"a",' * 20_000}
    fields_df = create_literal_df(spark, zip(texts), "text string").select(
        "text", csv_fields.split_fields(F.col("text"))
    )
    assert dict(fields_df.collect()) == {
        text: brute_force.split_csv_line(text) for text in texts
    }


@pytest.mark.parametrize(
    "kind, parse",
    [("double", csv_fields.parse_double), ("bigint", csv_fields.parse_bigint)],
)
def test_numeric_parsing_matches_reference_on_random_fields(spark, kind, parse):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("00112.eE+-", k=rng.randrange(1, 8))) for _ in range(8_000)
    }
    texts |= {
        str(2**63 - 1),
        f"{2**63 - 1}.0",
        str(2**63),
        str(-(2**63)),
        "9007199254740993",
        "9.007199254740993e15",
    }
    texts |= {
        "1." + "0" * 60 + "1",
        "0" * 60 + "7",
        "1" + "0" * 400,
        "1e-400",
        "1e999",
        "0e99999999999",
        "1e99999999999",
    }
    texts |= {" 1", "1 ", "1\n", "1d", "0x10", "1_0", "inf", "Infinity", "١٢", "1,5"}
    parsed_df = (
        create_literal_df(spark, zip(texts), "text string")
        .repartition(2)
        .select("text", parse(F.col("text")))
    )
    assert dict(parsed_df.collect()) == {
        text: brute_force.parse_value(text, kind) for text in texts
    }
